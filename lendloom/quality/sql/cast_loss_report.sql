WITH listed (table_name, column_name, reading) AS (
    VALUES ('customer_attributes', 'snapshot_date', 'date'), ('customer_attributes', 'age', 'int'),
           ('customer_financials', 'snapshot_date', 'date'), ('customer_financials', 'annual_income', 'double'),
           ('customer_financials', 'num_of_loan', 'int'), ('customer_financials', 'num_of_delayed_payment', 'int'),
           ('customer_financials', 'changed_credit_limit', 'int'),
           ('customer_financials', 'outstanding_debt', 'double'),
           ('customer_financials', 'credit_history_age', 'years'),
           ('customer_financials', 'amount_invested_monthly', 'double'),
           ('customer_financials', 'monthly_balance', 'double'),
           ('clickstream', 'snapshot_date', 'date'), ('loan_daily', 'snapshot_date', 'date')
), cells AS (
    SELECT 'customer_attributes' AS table_name, column_name, v
    FROM customer_attributes UNPIVOT INCLUDE NULLS (v FOR column_name IN (snapshot_date, age))
    UNION ALL
    SELECT 'customer_financials', column_name, v
    FROM customer_financials UNPIVOT INCLUDE NULLS (v FOR column_name IN (
        snapshot_date, annual_income, num_of_loan, num_of_delayed_payment, changed_credit_limit,
        outstanding_debt, credit_history_age, amount_invested_monthly, monthly_balance))
    UNION ALL SELECT 'clickstream', 'snapshot_date', snapshot_date FROM clickstream
    UNION ALL SELECT 'loan_daily', 'snapshot_date', snapshot_date FROM loan_daily
), judged AS (
    SELECT table_name, column_name, v, n,
           [CASE reading
                WHEN 'date' THEN try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
                WHEN 'int' THEN try_cast(trunc(try_cast(regexp_extract(
                    t, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DOUBLE)) AS INT) IS NOT NULL
                WHEN 'double' THEN regexp_full_match(
                    t, '(?i)[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*')
                ELSE regexp_matches(t, '\d[[:space:]]*Years') AND regexp_matches(t, '\d[[:space:]]*Months')
            END FOR t IN [v, trim(v, '_')]] AS readable,
           v IS NOT NULL AND NOT readable[1] AS lost
    FROM listed LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (lost), 0)::BIGINT AS unreadable_count,
       coalesce(sum(n) FILTER (lost AND readable[2]), 0)::BIGINT AS recoverable_count,
       first(v ORDER BY n DESC, v) FILTER (lost) AS top_unreadable
FROM judged
GROUP BY table_name, column_name
