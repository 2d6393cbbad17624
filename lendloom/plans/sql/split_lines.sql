-- uses: landed_lines
SELECT *, regexp_full_match(line_text, '("([^"\\]|\\.)*"|[^,"]*)(,("([^"\\]|\\.)*"|[^,"]*))*') AS well_quoted,
       [nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,"]*),', 1)] AS fields
FROM landed_lines
WHERE line_no = 1 OR trim(line_text, ' ') <> ''
