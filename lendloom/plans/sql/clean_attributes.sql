-- uses: attribute_values
SELECT customer_id, snapshot_date, coalesce(age, -1) AS age, coalesce(occupation, 'unknown') AS occupation
FROM (SELECT DISTINCT * FROM attribute_values)
