-- uses: attribute_values
-- uses: first_loans
SELECT * FROM attribute_values LEFT JOIN first_loans USING (customer_id)
