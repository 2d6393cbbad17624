-- uses: attribute_values
-- uses: joined_table_keys
SELECT table_name, customer_id, snapshot_date, count(*) AS row_count,
       customer_id IN (SELECT customer_id FROM attribute_values WHERE customer_id IS NOT NULL) AS customer_known
FROM joined_table_keys ANTI JOIN attribute_values USING (customer_id, snapshot_date)
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY table_name, customer_id, snapshot_date
