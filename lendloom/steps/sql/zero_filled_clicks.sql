-- uses: click_values
SELECT customer_id, snapshot_date, coalesce(COLUMNS('^fe_'), 0) FROM click_values
