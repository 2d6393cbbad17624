-- uses: click_values
WITH cells AS MATERIALIZED (
    SELECT row_no, name[4:]::INT AS number, v
    FROM (SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM click_values))
    UNPIVOT (v FOR name IN (COLUMNS('^fe_')))
), measured AS (
    SELECT a.number AS a, b.number AS b, count(*) AS n,
           if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.number < b.number
    GROUP BY ALL
)
SELECT 'fe_' || a AS feature_a, 'fe_' || b AS feature_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT * FROM range(1, 21) lower_number (a) JOIN range(1, 21) higher_number (b) ON a < b)
LEFT JOIN measured USING (a, b)
