SELECT customer_id, snapshot_date, occupation,
       if(regexp_full_match(occupation, '_+'), NULL, occupation) AS stated_occupation
FROM customer_attributes
