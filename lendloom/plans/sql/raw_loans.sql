SELECT * FROM loan_daily
