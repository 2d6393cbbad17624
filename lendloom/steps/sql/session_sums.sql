-- uses: zero_filled_clicks
SELECT customer_id, snapshot_date, list_sum([*COLUMNS('^fe_')])::BIGINT AS session_sum FROM zero_filled_clicks
