-- uses: loan_values
SELECT *, DATE '1970-01-01' + floor(epoch(posted_at) / 86400)::INT AS posted_day,
       (posted_day - snapshot_date)::INT AS lag
FROM loan_values
