-- uses: clean_attributes
SELECT customer_id, snapshot_date, month(snapshot_date)::INT AS month FROM clean_attributes
