SELECT * FROM customer_financials
