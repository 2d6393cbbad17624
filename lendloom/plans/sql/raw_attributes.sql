SELECT * FROM customer_attributes
