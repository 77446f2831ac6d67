"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), placed AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM words
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, n,
            concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ) WHERE place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit,
        first(page_id) OVER copies AS original
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM marked
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normal WINDOW copies AS (PARTITION BY text)
"""

_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_TERMS} AS w FROM documents),
items AS (SELECT item_id, {_TERMS} AS w FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(w), 10) AS n, array_to_string(w[i : i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 9, 1))) AS i FROM items)
    WHERE len(w) > 0
), runs AS (
    SELECT doc_id, place, n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, n ORDER BY place
        ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
        (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
          FROM runs JOIN windows USING (n, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids NOTNULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
