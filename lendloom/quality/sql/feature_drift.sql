-- uses: row_features
WITH cells AS (
    SELECT feature_name, v, date_trunc('month', snapshot_date)::DATE AS snapshot_month,
           snapshot_date < DATE '2024-01-01' AS is_baseline
    FROM row_features
    UNPIVOT INCLUDE NULLS (v FOR feature_name IN (debt_to_income, session_sum, COLUMNS('^fe_')))
    WHERE snapshot_date IS NOT NULL
), deciles AS (
    SELECT feature_name, [sorted[(len(sorted) * k + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature_name, list(v ORDER BY v) AS sorted FROM cells WHERE is_baseline AND v IS NOT NULL GROUP BY 1)
), shares AS (
    SELECT feature_name, if(is_baseline, NULL, snapshot_month) AS snapshot_month, bin, count(*) AS row_count,
           (count(*) FILTER (bin = if(v IS NULL, 10, len([e FOR e IN edges IF e < v]))) + 0.5) / (count(*) + 5.5) AS share,
           bool_or(edges IS NOT NULL) AS has_edges
    FROM cells LEFT JOIN deciles USING (feature_name), range(11) bins (bin)
    GROUP BY 1, 2, 3
)
SELECT a.feature_name, a.snapshot_month, a.row_count, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a
LEFT JOIN shares b ON a.feature_name = b.feature_name AND a.bin = b.bin AND b.snapshot_month IS NULL AND b.has_edges
WHERE a.snapshot_month IS NOT NULL
GROUP BY ALL
