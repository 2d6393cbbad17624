-- uses: silver_feature_store
SELECT ['both', 'occupation', 'credit_mix', 'total'][grouping(job, rating) + 1] AS segment_level,
       coalesce(job, '(all)') AS occupation, coalesce(rating, '(all)') AS credit_mix,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (total_overdue_amt > 0) AS overdue_rows, overdue_rows / row_count AS overdue_rate
FROM (SELECT *, occupation AS job, coalesce(credit_mix, 'unknown') AS rating FROM silver_feature_store)
WHERE num_installments IS NOT NULL
GROUP BY CUBE (job, rating)
HAVING count(*) > 0
