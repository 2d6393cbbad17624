-- uses: split_lines
SELECT fields[1] AS customer_id, fields[2] AS snapshot_date, fields[3] AS age, fields[4] AS occupation
FROM split_lines
WHERE feed = 'attributes' AND line_no > 1
