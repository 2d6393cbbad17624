"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(w) < 2 THEN w
        ELSE list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) END) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM docs
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 13 AS is_whole,
        string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen
    FROM windows
), marked AS (
    SELECT doc_id, place, word,
        bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id, row_number() OVER () AS row_no,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1)) AS address
    FROM pages
), patterns(pattern, expression) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '($|[^a-z0-9])'
    FROM unnest(['casino', 'poker', 'bets', 'betting', 'porn', 'xxx', 'spam']) AS t(word)
    UNION ALL VALUES ('||ads.', '^([^/?#]*\.)?ads\.'), ('/wp-login.php', '/wp-login\.php'),
        ('/cart/*checkout', '(?s)/cart/.*checkout'), ('.exe|', '\.exe$'), ('.apk|', '\.apk$')
), judged AS (
    SELECT page_id, host, path,
        arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
        arg_max(rule_verdict, length(rule_host || rule_path)) AS verdict,
        max((length(pattern), pattern))[2] AS pattern
    FROM parts
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    LEFT JOIN patterns ON regexp_matches(address, expression) AND rule_host IS NULL
    GROUP BY row_no, page_id, host, path
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict, pattern
FROM judged
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN first_id END AS refers_to
FROM firsts
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

LANGUAGE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), counts AS (
    SELECT lang, array_to_string(w[i:i + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM pieces), range(1, 5) AS sizes(size)
    WHERE i + size - 1 <= len(w) GROUP BY ALL HAVING f >= 30
), candidates AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, f AS a FROM counts WHERE size > 1
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
        (2000000 * a::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(w))) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(w[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(w[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, array_to_string(w[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
    WHERE i < j AND j <= len(w) AND j - i + 1 < len(w) GROUP BY ALL
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""

REPEATED_LINES = r"""
WITH docs AS (
    SELECT doc_id, row_number() OVER () AS row_no,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT doc_id, row_no, place, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT *, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM docs)
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS dropped FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped, sha256(
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
