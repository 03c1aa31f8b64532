"""DuckDB equivalents of the jobs that are fully expressible in SQL. Assumes unique document ids."""

_ASCII_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_WORDS = (
    f"regexp_extract_all(coalesce({_ASCII_LOWER_TEMPLATE.format('text')}, ''),"
    r" '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LINE_KEY = _ASCII_LOWER_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

WORDS_WITHOUT_REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
passages AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS place,
           unnest([md5_number(array_to_string(words[i + 1:i + 50], ' '))
                   FOR i IN range(len(words) - 49)]) AS passage
    FROM split),
repeats AS (FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

TEXTS_WITHOUT_COMMON_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS line_key FROM placed),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

BENCHMARK_OVERLAPS = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::varchar AS item, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS n
          FROM benchmark),
wanted AS (
    SELECT item, n, unnest([array_to_string(words[i + 1:i + n], ' ')
                            FOR i IN range(len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS place,
           unnest([array_to_string(words[i + 1:i + n], ' ')
                   FOR i IN range(len(words) - n + 1)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM wanted)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS hit
    FROM passages JOIN wanted USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""
