-- uses: clean_attributes
SELECT 'age' AS column_name, 50 AS pct, quantile_disc(age, 0.5)::DOUBLE AS quantile_value, count(age) AS value_count
FROM clean_attributes
