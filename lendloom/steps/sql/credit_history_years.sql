SELECT customer_id, snapshot_date, credit_history_age,
       try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]*Years', 1) AS DOUBLE)
           + try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]*Months', 1) AS DOUBLE) / 12 AS years
FROM customer_financials
