"""DuckDB reference queries for the text reports that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), held AS (
    SELECT *,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id)
               AS holder
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM held
"""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '{_WORD}')"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, words[start : start + size - 1] AS members
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start) WHERE size > 0
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM places JOIN windows ON ahead[1] = members[1] AND ahead[1 : size] = members
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

KEPT_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), {_LOWER}) AS key
    FROM lines
), keepers AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS kept FROM keyed LEFT JOIN keepers USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (kept), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Only valid for conversations that fit in a single part. Spans are omitted.
MAXIMAL_CONVERSATIONS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), logs AS (
    SELECT conv_id, list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10)
                         ORDER BY turn NULLS FIRST, role, text) AS log
    FROM turns GROUP BY conv_id
), continued AS (
    SELECT log[1 : size] AS log FROM logs, unnest(range(1, len(log))) AS sizes(size)
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(log) AS n_turns, count(*) AS n_copies,
       array_to_string(log, '') AS text
FROM logs ANTI JOIN continued USING (log) GROUP BY log
"""
