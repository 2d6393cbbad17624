-- uses: row_features
SELECT coalesce(snapshot_date::VARCHAR, 'undated') AS date_label,
       count(*) AS row_count,
       count(*) FILTER (customer_id IS NULL OR key_rows > 1) AS bad_key_rows,
       count(*) FILTER (age_missing = 1) AS age_missing_rows,
       count(*) FILTER (debt_to_income > 1e6 OR loan_to_income > 1e6) AS blown_ratio_rows,
       count(*) FILTER (days_since_first_loan < 0) AS future_loan_rows,
       snapshot_date IS NOT NULL
           AND greatest(bad_key_rows, age_missing_rows, blown_ratio_rows) * 10 <= row_count AS published
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, snapshot_date) AS key_rows FROM row_features)
GROUP BY snapshot_date
