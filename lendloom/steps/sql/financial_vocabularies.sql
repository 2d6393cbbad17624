-- uses: clean_financials
SELECT column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS code
FROM clean_financials
UNPIVOT (category FOR column_name IN (type_of_loan_clean, credit_mix, payment_of_min_amount, payment_behaviour))
GROUP BY column_name, category
