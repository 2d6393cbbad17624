-- uses: clean_attributes
SELECT customer_id, snapshot_date, age, if(age < 0, 1, 0) AS age_missing FROM clean_attributes
