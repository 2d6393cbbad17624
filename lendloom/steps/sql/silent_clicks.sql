-- uses: zero_filled_clicks
SELECT customer_id, snapshot_date, if(list_distinct([*COLUMNS('^fe_')]) = [0], 1, 0) AS no_clicks
FROM zero_filled_clicks
