-- uses: raw_clicks
SELECT * REPLACE (try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date)
FROM raw_clicks
