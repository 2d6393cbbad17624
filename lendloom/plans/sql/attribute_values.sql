-- uses: raw_attributes
SELECT customer_id,
       try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date,
       try_cast(trunc(try_cast(regexp_extract(
           age, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DOUBLE)) AS INT) AS age,
       CASE WHEN NOT regexp_full_match(occupation, '_+') THEN occupation END AS occupation
FROM raw_attributes
