-- uses: loan_states
SELECT a.state AS from_state, coalesce(b.state, 'gone') AS to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share
FROM loan_states a
LEFT JOIN loan_states b ON a.loan_id = b.loan_id AND b.snapshot_month = a.snapshot_month + INTERVAL 1 MONTH
WHERE a.snapshot_month < (SELECT max(snapshot_month) FROM loan_states)
GROUP BY 1, 2
