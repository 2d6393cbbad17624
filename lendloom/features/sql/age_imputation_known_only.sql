-- uses: attribute_values
SELECT *, if(age >= 0, 0, 1) AS age_missing,
       if(age >= 0, age, quantile_disc(age, 0.5) FILTER (age >= 0) OVER ())::DOUBLE AS age_imputed
FROM (SELECT DISTINCT customer_id, snapshot_date, age FROM attribute_values)
