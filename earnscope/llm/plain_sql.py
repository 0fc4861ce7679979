"""DuckDB statements that restate some of :mod:`earnscope.llm.queries` by brute force.

They read views named like the tables. They document what the queries return, and the tests compare
the two.
"""

# Checks every 400-byte window. Texts are hex-encoded (two digits per byte) and first split into
# overlapping chunks, because the cost of a substring grows with its offset.
REPEATED_SUBSTRINGS_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, hex(coalesce(text, '')) AS digits,
        coalesce(strlen(text), 0) AS n_bytes
    FROM documents
), chunks AS MATERIALIZED (
    SELECT doc, base, substr(digits, 2 * base + 1, 2 * 799) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 399, 400)) AS base FROM texts)
), windows AS (
    SELECT doc, base + skip AS place, md5_number(substr(digits, 2 * skip + 1, 800)) AS content
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 399)) AS skip FROM chunks)
), repeated AS MATERIALIZED (
    SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), steps AS (
    SELECT *, lag(place + 400) OVER (PARTITION BY doc ORDER BY place) AS covered_to
    FROM (SELECT *, true AS is_window FROM repeated UNION ALL SELECT doc, n_bytes, false FROM texts)
), gaps AS (
    SELECT doc, is_window, coalesce(covered_to, 0) AS low, place AS high
    FROM steps WHERE covered_to IS NULL OR place > covered_to
)
SELECT doc_id, n_bytes, (n_bytes - sum(high - low))::BIGINT AS n_removed,
    count(*) FILTER (is_window) AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * low + 1, 2 * (high - low)), '' ORDER BY low)))
        AS kept_sha256
FROM texts JOIN gaps USING (doc)
GROUP BY doc, doc_id, n_bytes
"""

DEDUPLICATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS FIRST, text) AS doc, *
    FROM (SELECT doc_id, text, count(*) AS copies FROM documents GROUP BY ALL)
), lines AS MATERIALIZED (
    SELECT doc, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place
    FROM (SELECT doc, string_split(text, chr(10)) AS parts FROM texts)
), windows AS (
    SELECT doc, place, lead(place, 2) OVER in_order AS last_place,
        [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS content
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines)
    WHERE bare != ''
    WINDOW in_order AS (PARTITION BY doc ORDER BY place)
), later AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc, place) > 1
), removed AS MATERIALIZED (
    SELECT *, place - row_number() OVER (PARTITION BY doc ORDER BY place) AS run
    FROM (SELECT DISTINCT doc, unnest(range(place, last_place + 1)) AS place FROM later)
), cuts AS (
    SELECT doc, sum(high - low)::BIGINT AS n_removed,
        list({'start': low::INT, 'end': high::INT} ORDER BY low) AS spans
    FROM (SELECT doc, min(place) AS low, max(place) + 1 AS high FROM removed GROUP BY doc, run)
    GROUP BY doc
), kept AS (
    SELECT doc, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN removed USING (doc, place)
    GROUP BY doc
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    if(texts.text != '', len(string_split(texts.text, chr(10))), 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed, coalesce(spans, []) AS spans
FROM (SELECT *, unnest(range(copies)) FROM texts) texts
LEFT JOIN cuts USING (doc) LEFT JOIN kept USING (doc)
"""

# The digest is Base32-encoded (RFC 4648), five bits per character.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        rank() OVER (PARTITION BY payload ORDER BY page_id NULLS LAST, url, html) = 1 AS is_first
    FROM (SELECT page_id, url, html, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(is_first, 'response', 'revisit') AS record_type, if(is_first, NULL, first_id) AS refers_to
FROM payloads
"""

# Materialises the full token list of every text.
INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
        len(tokens) AS n,
        [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM (
        SELECT doc_id, coalesce(text, '') AS whole, sha256(concat('1:', doc_id)) AS digest
        FROM documents
    )
), parted AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[1:low], ''), '') AS head,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:n], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parted
"""
