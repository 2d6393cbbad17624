-- uses: attribute_values
-- uses: posted_loans
SELECT customer_id, snapshot_date, count(*) FILTER (age < 90) AS loan_rows_90d,
       count(DISTINCT loan_id) FILTER (age < 90) AS loans_90d,
       count(*) FILTER (age < 90 AND overdue_amt > 0) AS overdue_rows_90d,
       max(overdue_amt) FILTER (age < 90) AS max_overdue_90d, max(age)::INT AS days_since_first_loan
FROM (
    SELECT s.*, s.snapshot_date - l.snapshot_date AS age, loan_id, overdue_amt
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM attribute_values) s
    LEFT JOIN posted_loans l ON s.customer_id = l.customer_id AND l.snapshot_date <= s.snapshot_date
                            AND coalesce(posted_day, l.snapshot_date) <= s.snapshot_date
)
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL
