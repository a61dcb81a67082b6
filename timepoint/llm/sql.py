"""What some of the corpus queries return, stated in plain DuckDB SQL. The tests hold the queries to it."""

from string import ascii_lowercase, ascii_uppercase

_TRANSLATE_LOWER_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

RETAINED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_TRANSLATE_LOWER_ARGS}) AS key
    FROM numbered
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

ARCHIVED_RECORDS_SQL = """
WITH headers AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
linked AS (
    SELECT *,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM headers
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM linked
"""

EXACT_DUPLICATES_SQL = f"""
WITH folded AS (SELECT doc_id, translate(coalesce(text, ''), {_TRANSLATE_LOWER_ARGS}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""
