-- uses: attribute_values
-- uses: joined_table_keys
SELECT snapshot_date, count(*) AS customers,
       count(*) FILTER ('customer_financials' IN found) AS with_financials,
       count(*) FILTER ('clickstream' IN found) AS with_clicks,
       count(*) FILTER ('loan_daily' IN found) AS with_loans,
       count(*) FILTER (len(found) = 3) AS with_all,
       count(*) FILTER (len(found) = 0) AS with_none
FROM (
    SELECT customer_id, snapshot_date, list_distinct(list(table_name)) AS found
    FROM attribute_values LEFT JOIN joined_table_keys USING (customer_id, snapshot_date)
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY snapshot_date
