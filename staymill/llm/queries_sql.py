"""Brute-force DuckDB reference queries for the corpus query columns that can be expressed in SQL."""

_SPACED_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""


def _words(table: str, key: str, split_expr: str) -> str:
    return f"""
        SELECT {key}, len(list) AS n_words, unnest(list) AS word, unnest(range(len(list))) AS place
        FROM (SELECT {key}, {split_expr} AS list FROM {table})
    """


def _phrase(size: str | int, partition_by: str = "doc_id") -> str:
    """Build SQL for the space-joined n-gram of `size` words starting at each word, truncated at the end of a text."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING"
    return f"string_agg(word, ' ') OVER ({window_spec})"


BENCHMARK_OVERLAP = f"""
WITH words AS ({_words("documents", "doc_id", _PLAIN_WORDS)}),
patterns AS (
    SELECT CAST(item_id AS VARCHAR) AS item, least(n_words, 10) AS size, {_phrase(10, "item_id, text")} AS phrase
    FROM ({_words("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id, text", _PLAIN_WORDS)})
    QUALIFY place + size <= n_words
),
candidates AS (
    SELECT doc_id, place, size, {_phrase("size", "doc_id, size")} AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM patterns)) AS size FROM words)
),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + size)) AS covered
        FROM candidates JOIN patterns USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len({_PLAIN_WORDS}) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

COMMON_LICENSE_NAMES = f"""
WITH named AS (
    SELECT doc_id, place,
           CASE WHEN {_phrase(4)} = 'gnu general public license' THEN 'gpl'
                WHEN {_phrase(2)} = 'apache license' THEN 'apache'
                WHEN {_phrase(2)} = 'cc by' THEN 'cc-by'
                WHEN {_phrase(2)} = 'mit license' THEN 'mit' END AS label
    FROM ({_words("documents", "doc_id", _PLAIN_WORDS)})
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len({_PLAIN_WORDS}) AS n_words FROM documents)
LEFT JOIN (FROM named WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_WORDS = f"""
WITH phrases AS (SELECT *, {_phrase(35)} AS phrase FROM ({_words("documents", "doc_id", _SPACED_WORDS)})),
starts AS (
    SELECT doc_id, place, word, place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats
    FROM phrases
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

WORD_COUNTS = rf"""
WITH phrases AS (SELECT *, {_phrase(3)} AS phrase FROM ({_words("documents", "doc_id", _SPACED_WORDS)})),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_SPACED_WORDS} AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted
"""
