-- uses: loan_states
-- uses: overdue_roll_rates
WITH RECURSIVE states (state) AS (VALUES ('current'), ('late_1'), ('late_2'), ('late_3'), ('gone')),
moves AS (
    SELECT a.state AS from_state, b.state AS to_state,
           if(a.state IN (SELECT from_state FROM overdue_roll_rates), coalesce(share, 0), (a.state = b.state)::INT) AS share
    FROM states a CROSS JOIN states b
    LEFT JOIN overdue_roll_rates ON from_state = a.state AND to_state = b.state
), forecast (months_ahead, loan_state, expected_loans) AS (
    SELECT 0, state, count(loan_id)::DOUBLE
    FROM states
    LEFT JOIN (SELECT * FROM loan_states QUALIFY snapshot_month = max(snapshot_month) OVER ()) USING (state)
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(expected_loans * share)
    FROM forecast JOIN moves ON loan_state = from_state
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT * FROM forecast
