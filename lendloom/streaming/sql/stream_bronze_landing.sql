-- uses: split_lines
SELECT file_id, feed, count(*) AS landed_rows, count(day) AS keyed_rows, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT *, if(well_quoted AND fields[1] IS NOT NULL,
                 try_cast(regexp_extract(fields[2], '^\d{4}-\d\d-\d\d$') AS DATE), NULL) AS day
    FROM split_lines
)
WHERE line_no > 1 AND feed IN ('attributes', 'financials', 'clickstream', 'loan_daily')
GROUP BY ALL
