-- uses: loan_months
SELECT snapshot_month, count(*) AS loans, list_unique(flatten(list(customers)))::BIGINT AS borrowers,
       count(*) FILTER (snapshot_month = first_month) AS new_loans,
       sum(balance) AS total_balance, sum(overdue) AS total_overdue,
       count(*) FILTER (overdue > 0) AS overdue_loans, overdue_loans / loans AS overdue_rate
FROM (SELECT *, min(snapshot_month) OVER (PARTITION BY loan_id) AS first_month FROM loan_months)
GROUP BY snapshot_month
