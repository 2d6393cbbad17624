-- uses: row_features
WITH cells AS (
    SELECT feature_name, v, defaulted
    FROM (SELECT * FROM row_features JOIN default_labels USING (customer_id, snapshot_date) WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (v FOR feature_name IN (debt_to_income, session_sum, days_since_first_loan, COLUMNS('^fe_')))
), deciles AS (
    SELECT feature_name, [sorted[(len(sorted) * k + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature_name, list(v ORDER BY v) AS sorted FROM cells WHERE v IS NOT NULL GROUP BY 1)
)
SELECT feature_name, if(v IS NULL, 0, 1 + len([e FOR e IN edges IF e < v]))::INT AS band,
       min(v) AS min_value, max(v) AS max_value, count(*) AS row_count,
       sum(defaulted)::BIGINT AS defaults, avg(defaulted) AS default_rate
FROM cells LEFT JOIN deciles USING (feature_name)
GROUP BY 1, 2
