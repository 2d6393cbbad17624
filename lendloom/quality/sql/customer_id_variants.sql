-- uses: attribute_values
-- uses: joined_table_keys
WITH spellings AS (
    SELECT table_name, customer_id, lower(trim(customer_id, ' ')) AS plain, count(*) AS row_count
    FROM (SELECT table_name, customer_id FROM joined_table_keys
          UNION ALL SELECT 'customer_attributes', customer_id FROM attribute_values)
    GROUP BY table_name, customer_id
), known AS (
    SELECT plain, first(customer_id ORDER BY row_count DESC, customer_id) AS likely_id
    FROM spellings
    WHERE table_name = 'customer_attributes'
    GROUP BY plain
)
SELECT table_name, customer_id, likely_id, row_count
FROM spellings JOIN known USING (plain)
WHERE customer_id <> likely_id
