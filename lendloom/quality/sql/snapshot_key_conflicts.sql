-- uses: attribute_values
-- uses: financial_values
-- uses: click_values
-- uses: silver_feature_store
SELECT customer_id, snapshot_date, a.n AS attribute_versions, coalesce(f.n, 0) AS financial_versions,
       coalesce(c.n, 0) AS click_versions, s.n AS silver_rows
FROM (SELECT customer_id, snapshot_date, count(*) AS n FROM silver_feature_store GROUP BY ALL) s
JOIN (SELECT customer_id, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM attribute_values) GROUP BY ALL) a
    USING (customer_id, snapshot_date)
LEFT JOIN (SELECT customer_id, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM financial_values) GROUP BY ALL) f
    USING (customer_id, snapshot_date)
LEFT JOIN (SELECT customer_id, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM click_values) GROUP BY ALL) c
    USING (customer_id, snapshot_date)
WHERE s.n > 1
