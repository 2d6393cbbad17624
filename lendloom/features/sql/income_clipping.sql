-- uses: silver_feature_store
WITH RECURSIVE clipped (occupation, rounds, incomes, size) AS (
    SELECT occupation, 0, list(annual_income), count(*)
    FROM silver_feature_store WHERE isfinite(annual_income) AND annual_income > 0 GROUP BY occupation
    UNION ALL
    SELECT occupation, rounds + 1, [x FOR x IN incomes IF abs(x - mean) <= reach] AS kept, size
    FROM (SELECT *, list_avg(incomes) AS mean, 3 * list_stddev_samp(incomes) AS reach FROM clipped)
    WHERE list_min(incomes) < list_max(incomes)
      AND greatest(list_max(incomes) - mean, mean - list_min(incomes)) > reach
)
SELECT DISTINCT ON (occupation) occupation, rounds, len(incomes) AS kept_rows, size - len(incomes) AS removed_rows,
       list_min(incomes) AS min_income, list_max(incomes) AS max_income,
       list_avg(incomes) AS mean_income, list_stddev_samp(incomes) AS stddev_income
FROM clipped
ORDER BY occupation, rounds DESC
