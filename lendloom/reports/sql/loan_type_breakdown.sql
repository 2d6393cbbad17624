-- uses: financial_values
WITH pieces AS (
    SELECT customer_id, snapshot_date,
           trim(unnest(flatten([string_split(p, ' and ') FOR p IN string_split(lower(type_of_loan), ',')])), ' ') AS piece
    FROM (SELECT DISTINCT customer_id, snapshot_date, type_of_loan FROM financial_values)
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT if(piece = 'not specified', 'Unknown',
          array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(piece, ' ')], ' ')) AS loan_type,
       count(*) AS mentions, count(DISTINCT (customer_id, snapshot_date)) AS snapshots,
       count(DISTINCT customer_id) AS customers
FROM pieces
WHERE piece <> ''
GROUP BY 1
