-- uses: loan_months
WITH loans AS (
    SELECT loan_id, min(snapshot_month) AS cohort_month, min(snapshot_month) FILTER (overdue > 0) AS overdue_month
    FROM loan_months GROUP BY loan_id
), aged AS (
    SELECT *, unnest(generate_series(
        0, datediff('month', cohort_month, (SELECT max(snapshot_month) FROM loan_months))))::INT AS months_on_book
    FROM loans
)
SELECT cohort_month, months_on_book, count(*) AS cohort_loans,
       count(*) FILTER (datediff('month', cohort_month, overdue_month) <= months_on_book) AS ever_overdue_loans,
       ever_overdue_loans / cohort_loans AS ever_overdue_rate
FROM aged
GROUP BY cohort_month, months_on_book
