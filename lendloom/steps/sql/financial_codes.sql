-- uses: clean_financials
-- uses: financial_vocabularies
WITH vocabulary AS (
    SELECT map(list(column_name || ':' || category), list(code)) AS codes, histogram(column_name) AS sizes
    FROM financial_vocabularies
)
SELECT customer_id, snapshot_date, type_of_loan_clean, credit_mix, payment_of_min_amount, payment_behaviour,
       codes['type_of_loan_clean:' || type_of_loan_clean]::DOUBLE AS type_of_loan_clean_idx,
       codes['credit_mix:' || credit_mix]::DOUBLE AS credit_mix_idx,
       coalesce(codes['payment_of_min_amount:' || payment_of_min_amount],
                sizes['payment_of_min_amount'], 0)::DOUBLE AS payment_of_min_amount_idx,
       coalesce(codes['payment_behaviour:' || payment_behaviour],
                sizes['payment_behaviour'], 0)::DOUBLE AS payment_behaviour_idx
FROM clean_financials, vocabulary
