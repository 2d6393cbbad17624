-- uses: exact_gold
WITH gold AS (
    SELECT true AS is_row, COLUMNS(* EXCLUDE (customer_id, snapshot_date))::DOUBLE FROM exact_gold
    UNION ALL BY NAME SELECT false AS is_row
)
SELECT column_name, count(*) FILTER (is_row) AS row_count, count(*) FILTER (is_row AND x IS NULL) AS null_count,
       count(*) FILTER (isnan(x)) AS nan_count, count(*) FILTER (x = 0) AS zero_count,
       min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value
FROM gold UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
GROUP BY column_name
