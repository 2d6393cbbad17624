-- uses: posted_loans
SELECT date_trunc('month', snapshot_date)::DATE AS snapshot_month, count(*) AS row_count,
       count(*) - count(lag) AS unposted_rows,
       count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 2) AS late_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 99 + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM posted_loans
WHERE snapshot_date IS NOT NULL
GROUP BY 1
