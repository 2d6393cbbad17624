SELECT customer_id, snapshot_date, type_of_loan,
       array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(type_of_loan), ' ')], ' ') AS titled
FROM customer_financials
