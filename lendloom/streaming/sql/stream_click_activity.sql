-- uses: click_values
SELECT *, list_sum([*COLUMNS('^fe_')])::BIGINT AS session_sum,
       if(list_distinct([*COLUMNS('^fe_')]) = [0], 1, 0) AS no_clicks
FROM (SELECT customer_id, snapshot_date, coalesce(COLUMNS('^fe_'), 0) FROM (SELECT DISTINCT * FROM click_values))
