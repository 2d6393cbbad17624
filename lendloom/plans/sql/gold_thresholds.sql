-- uses: fitted_quantiles_exact
SELECT max(quantile_value) FILTER (column_name = 'age') AS median_age,
       max(quantile_value) FILTER (pct = 90) AS high_use,
       max(quantile_value) FILTER (pct = 25) AS q1,
       max(quantile_value) FILTER (pct = 50 AND column_name <> 'age') AS q2,
       max(quantile_value) FILTER (pct = 75) AS q3
FROM fitted_quantiles_exact
