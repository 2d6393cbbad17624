-- uses: split_lines
SELECT file_id, line_no, feed,
       CASE WHEN NOT well_quoted THEN 'broken_quoting'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN fields[1] IS NULL THEN 'no_customer'
            WHEN try_cast(regexp_extract(fields[2], '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL THEN 'bad_date'
       END AS reason,
       line_text
FROM split_lines
JOIN (VALUES ('attributes', 4), ('financials', 22), ('clickstream', 22), ('loan_daily', 6)) feeds (feed, width)
    USING (feed)
WHERE line_no > 1 AND reason IS NOT NULL
