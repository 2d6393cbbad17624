-- uses: split_lines
WITH header AS (
    SELECT feed, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM (SELECT feed, arg_min(fields, file_id) AS fields FROM split_lines WHERE line_no = 1 GROUP BY feed)
), cells AS (
    SELECT header.*, line_no, fields[column_no] AS v
    FROM header
    LEFT JOIN split_lines ON header.feed = split_lines.feed AND line_no > 1 AND well_quoted
)
SELECT feed, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS INT)) THEN 'int'
            WHEN count(v) = count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
            WHEN count(v) = count(try_cast(regexp_extract(v, '^\d{4}-\d\d-\d\d$') AS DATE)) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(v) AS null_count
FROM cells
GROUP BY feed, column_no, column_name
