-- uses: clean_attributes
SELECT customer_id, snapshot_date, age, if(age < 0, quantile_disc(age, 0.5) OVER (), age)::DOUBLE AS age_imputed
FROM clean_attributes
