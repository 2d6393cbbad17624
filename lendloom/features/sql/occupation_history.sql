-- uses: attribute_values
WITH stated AS (
    SELECT customer_id, snapshot_date, min(occupation) AS occupation
    FROM attribute_values
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL AND occupation <> ''
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY customer_id, occupation ORDER BY snapshot_date) AS run
    FROM stated
)
SELECT customer_id, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY customer_id ORDER BY min(snapshot_date)) AS valid_to,
       occupation, count(*) AS snapshots
FROM runs
GROUP BY customer_id, occupation, run
