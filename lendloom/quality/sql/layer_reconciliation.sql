-- uses: attribute_values
-- uses: financial_values
-- uses: click_values
-- uses: loan_values
-- uses: silver_feature_store
WITH sizes (table_name, bronze_rows) AS (
    VALUES ('customer_attributes', (SELECT count(*) FROM customer_attributes)),
           ('customer_financials', (SELECT count(*) FROM customer_financials)),
           ('clickstream', (SELECT count(*) FROM clickstream)),
           ('loan_daily', (SELECT count(*) FROM loan_daily))
), kept AS (
    SELECT 'customer_attributes' AS table_name, customer_id, snapshot_date
    FROM (SELECT DISTINCT * FROM attribute_values)
    UNION ALL SELECT 'customer_financials', customer_id, snapshot_date FROM (SELECT DISTINCT * FROM financial_values)
    UNION ALL SELECT 'clickstream', customer_id, snapshot_date FROM (SELECT DISTINCT * FROM click_values)
    UNION ALL SELECT 'loan_daily', customer_id, snapshot_date FROM loan_values
), fates AS (
    SELECT table_name, count(*) AS kept_rows, count(on_spine) AS matched_rows,
           count(*) FILTER (customer_id IS NULL OR snapshot_date IS NULL) AS unkeyed_rows
    FROM kept
    LEFT JOIN (SELECT DISTINCT customer_id, snapshot_date, true AS on_spine FROM attribute_values)
        USING (customer_id, snapshot_date)
    GROUP BY ALL
), carried AS (
    SELECT table_name, count(*) AS n
    FROM silver_feature_store JOIN (SELECT DISTINCT * FROM kept) USING (customer_id, snapshot_date)
    GROUP BY ALL
)
SELECT table_name, bronze_rows, bronze_rows - coalesce(kept_rows, 0) AS repeated_rows,
       coalesce(unkeyed_rows, 0) AS unkeyed_rows,
       coalesce(kept_rows - unkeyed_rows - matched_rows, 0) AS unmatched_rows,
       coalesce(matched_rows, 0) AS matched_rows,
       if(table_name = 'customer_attributes', (SELECT count(*) FROM silver_feature_store), coalesce(n, 0))
           AS silver_rows
FROM sizes LEFT JOIN fates USING (table_name) LEFT JOIN carried USING (table_name)
