-- uses: attribute_values
-- uses: financial_values
-- uses: click_values
SELECT *
FROM attribute_values
LEFT JOIN financial_values USING (customer_id, snapshot_date)
LEFT JOIN click_values USING (customer_id, snapshot_date)
