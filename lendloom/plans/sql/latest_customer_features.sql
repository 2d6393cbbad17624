-- uses: exact_gold
SELECT DISTINCT ON (customer_id) *
FROM exact_gold
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY ALL DESC NULLS LAST
