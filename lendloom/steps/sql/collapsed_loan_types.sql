SELECT customer_id, snapshot_date, type_of_loan,
       CASE WHEN type_of_loan IS NULL OR type_of_loan = 'Not Specified' THEN 'Unknown'
            WHEN contains(type_of_loan, ',') OR contains(type_of_loan, ' and ') THEN 'Multiple'
            ELSE type_of_loan END AS collapsed
FROM customer_financials
