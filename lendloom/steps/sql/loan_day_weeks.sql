-- uses: loan_snapshot_totals
SELECT customer_id, snapshot_date, week(snapshot_date)::INT AS week_of_year FROM loan_snapshot_totals
