SELECT * FROM feed_lines
QUALIFY max(received_at) OVER (PARTITION BY file_id) < TIMESTAMPTZ '2024-07-01 00:00:00+00'
