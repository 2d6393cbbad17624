-- uses: clean_financials
SELECT 'credit_history_age' AS column_name, unnest([25, 50, 75]) AS pct,
       unnest(quantile_disc(credit_history_age, [0.25, 0.5, 0.75])) AS quantile_value,
       count(credit_history_age) AS value_count
FROM clean_financials
