-- uses: default_rate_by_decile
WITH shares AS (
    SELECT *, (defaults + 0.5) / sum(defaults + 0.5) OVER feature AS bad,
           (row_count - defaults + 0.5) / sum(row_count - defaults + 0.5) OVER feature AS good
    FROM default_rate_by_decile
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, count(*) AS bands, min(default_rate) AS lowest_default_rate,
       max(default_rate) AS highest_default_rate,
       sum((bad - good) * ln(bad / good)) AS information_value
FROM shares
GROUP BY feature_name
