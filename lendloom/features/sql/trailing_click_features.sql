-- uses: stream_click_activity
SELECT customer_id, snapshot_date, count(*) FILTER (age < 90) AS rows_90d,
       count(*) FILTER (age < 90 AND no_clicks = 1) AS silent_rows_90d,
       avg(session_sum) FILTER (age < 90) AS mean_session_sum_90d,
       max(session_sum) FILTER (age < 90) AS max_session_sum_90d,
       (min(age) FILTER (no_clicks = 0))::INT AS days_since_active
FROM (
    SELECT s.*, s.snapshot_date - c.snapshot_date AS age, session_sum, no_clicks
    FROM (SELECT DISTINCT customer_id, snapshot_date FROM stream_click_activity) s
    JOIN stream_click_activity c ON s.customer_id = c.customer_id AND c.snapshot_date <= s.snapshot_date
)
GROUP BY ALL
