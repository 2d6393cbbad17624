-- uses: loan_months
SELECT a.loan_id, a.snapshot_month,
       CASE WHEN a.overdue <= 0 THEN 'current' WHEN b.overdue > 0 AND c.overdue > 0 THEN 'late_3'
            WHEN b.overdue > 0 THEN 'late_2' ELSE 'late_1' END AS state
FROM loan_months a
LEFT JOIN loan_months b ON a.loan_id = b.loan_id AND b.snapshot_month = a.snapshot_month - INTERVAL 1 MONTH
LEFT JOIN loan_months c ON a.loan_id = c.loan_id AND c.snapshot_month = a.snapshot_month - INTERVAL 2 MONTH
