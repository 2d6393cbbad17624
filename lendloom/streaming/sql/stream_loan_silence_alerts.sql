WITH postings AS (
    SELECT loan_id, epoch_us(posted_at) AS posted, min(customer_id) AS customer_id, max(balance) AS balance
    FROM loan_daily WHERE loan_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT *, posted + 45 * 86400 * 1000000::BIGINT AS due, max(posted) OVER () AS latest,
           lead(posted) OVER (PARTITION BY loan_id ORDER BY posted) AS resumed
    FROM postings
)
SELECT loan_id, make_timestamp(posted) AS silent_since, make_timestamp(due) AS alert_at,
       make_timestamp(resumed) AS resumed_at, customer_id, balance
FROM followed WHERE balance > 0 AND coalesce(resumed, latest) > due
