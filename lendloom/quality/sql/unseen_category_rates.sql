-- uses: silver_feature_store
WITH cells AS (
    SELECT column_name, category, snapshot_date
    FROM silver_feature_store
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        type_of_loan_clean, credit_mix, payment_of_min_amount, payment_behaviour))
), seen AS (
    SELECT DISTINCT column_name, category, true AS is_seen
    FROM cells
    WHERE snapshot_date < DATE '2024-07-01'
)
SELECT column_name, date_trunc('month', snapshot_date)::DATE AS snapshot_month,
       count(*) AS row_count, count(*) FILTER (category IS NULL) AS null_rows,
       count(category) FILTER (is_seen IS NULL) AS unseen_rows,
       count(DISTINCT category) FILTER (is_seen IS NULL) AS unseen_categories,
       unseen_rows / row_count AS unseen_share
FROM cells LEFT JOIN seen USING (column_name, category)
WHERE snapshot_date >= DATE '2024-07-01'
GROUP BY 1, 2
