"""DuckDB SQL reference implementations of three corpus queries, used to validate the Spark jobs."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOWS = (
    "[array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w) - width + 1)]"
)

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    keep_id = doc_id AS kept, text_sha256, n_chars
FROM digests
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, sign(len(w))))
    ]) AS shingles
    FROM words
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, CAST(item_id AS VARCHAR) AS item_id,
        {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS width
    FROM benchmark
    WHERE len(w) > 0
), item_windows AS (
    SELECT item, item_id, width, unnest(range(len(w) - width + 1)) AS item_start,
        unnest({_WINDOWS}) AS words
    FROM items
), doc_windows AS (
    SELECT doc_id, unnest(range(len(w) - width + 1)) AS start,
        unnest({_WINDOWS}) AS words
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS MATERIALIZED (
    SELECT doc_id, item, item_id, width, start, start - item_start AS diagonal,
        start - row_number() OVER (PARTITION BY doc_id, item, diagonal ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (words)
), runs AS (
    SELECT doc_id, count(*) + width - 1 AS length
    FROM hits
    GROUP BY doc_id, item, width, diagonal, run
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM hits)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    covered.n_hit IS NOT NULL AS contaminated,
    (SELECT coalesce(max(length), 0) FROM runs WHERE runs.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN covered USING (doc_id)
"""
