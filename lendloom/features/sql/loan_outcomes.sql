-- uses: loan_values
WITH keyed AS (
    SELECT * FROM loan_values
    WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
), loans AS (
    SELECT loan_id, first(customer_id ORDER BY customer_id IS NULL, snapshot_date, customer_id) AS customer_id,
           min(snapshot_date) AS start_date, (start_date + INTERVAL 6 MONTH)::DATE AS judged_on,
           min(snapshot_date) FILTER (overdue_amt > 0) AS first_overdue_date
    FROM keyed
    GROUP BY loan_id
)
SELECT *, CASE WHEN judged_on > (SELECT max(snapshot_date) FROM keyed) THEN NULL
               WHEN first_overdue_date <= judged_on THEN 1 ELSE 0 END AS fell_overdue
FROM loans
