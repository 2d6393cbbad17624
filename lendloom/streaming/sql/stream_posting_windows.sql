-- uses: posted_loans
SELECT make_timestamp((floor(epoch(posted_at) / 21600)::BIGINT - back) * 21600 * 1000000) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
       count(*) FILTER (customer_id IS NULL OR snapshot_date IS NULL) AS unkeyed_rows,
       count(*) FILTER (lag > 2) AS late_rows, count(*) FILTER (overdue_amt > 0) AS overdue_rows
FROM posted_loans, range(4) steps (back)
WHERE posted_at IS NOT NULL
GROUP BY 1
