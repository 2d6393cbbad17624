-- uses: split_lines
SELECT fields[1] AS customer_id, fields[2] AS snapshot_date, try_cast(fields[3] AS BIGINT) AS loan_id,
       try_cast(fields[4] AS DOUBLE) AS loan_amt, try_cast(fields[5] AS DOUBLE) AS overdue_amt,
       try_cast(fields[6] AS DOUBLE) AS balance
FROM split_lines
WHERE feed = 'loan_daily' AND line_no > 1
