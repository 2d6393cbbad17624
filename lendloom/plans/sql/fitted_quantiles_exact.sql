-- uses: fit_rows
WITH wanted (column_name, pct) AS (
    VALUES ('age', 50), ('credit_utilization_ratio', 90),
           ('credit_history_age', 25), ('credit_history_age', 50), ('credit_history_age', 75)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY v) AS place,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM (SELECT age::DOUBLE AS age, credit_utilization_ratio, credit_history_age FROM fit_rows)
    UNPIVOT (v FOR column_name IN (age, credit_utilization_ratio, credit_history_age))
    WHERE NOT isnan(v)
)
SELECT column_name, pct, min(v) FILTER (place * 100 >= n * pct) AS quantile_value, count(v) AS value_count
FROM wanted LEFT JOIN ranked USING (column_name)
GROUP BY ALL
