-- uses: attribute_values
-- uses: loan_values
SELECT customer_id, snapshot_date, month(snapshot_date)::INT AS month, week(snapshot_date)::INT AS week_of_year,
       (snapshot_date - first_loan_date)::INT AS days_since_first_loan
FROM (SELECT DISTINCT customer_id, snapshot_date FROM attribute_values)
LEFT JOIN (SELECT customer_id, min(snapshot_date) AS first_loan_date FROM loan_values GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
