-- uses: loan_values
WITH exposures AS (
    SELECT snapshot_month, customer_id, round(sum(balance), 2) AS exposure, count(*) AS loans
    FROM (
        SELECT date_trunc('month', snapshot_date)::DATE AS snapshot_month, customer_id, loan_id, max(balance) AS balance
        FROM loan_values
        WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL AND loan_id IS NOT NULL AND isfinite(balance)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT snapshot_month,
       (row_number() OVER (PARTITION BY snapshot_month ORDER BY exposure DESC, customer_id))::INT AS exposure_rank,
       customer_id, exposure, loans,
       exposure / nullif(round(sum(exposure) OVER (PARTITION BY snapshot_month), 2), 0) AS book_share
FROM exposures
QUALIFY exposure_rank <= 100
