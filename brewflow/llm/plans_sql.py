"""DuckDB reference queries for the results of :mod:`brewflow.llm.plans` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _windows(table: str, id_col: str, length: str) -> str:
    """Build a subquery with one row per n-gram of size ``length`` in the table's ``words``. ``start`` is 1-based."""
    ngram = f"struct_pack(start := i, size := {length}, run := array_to_string(words[i:i + {length} - 1], ' '))"
    ngrams = f"[{ngram} FOR i IN range(1, len(words) - {length} + 2)]"
    return f"(SELECT {id_col}, unnest({ngrams}, recursive := true) FROM {table})"


BASE_QUALITY_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered FROM (
        SELECT doc_id, unnest(range(start, start + 3)) AS place
        FROM (SELECT * FROM {_windows("split", "doc_id", "3")} QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

DECONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS needed FROM benchmark WHERE needed > 0
), sized AS (
    SELECT *, unnest((SELECT list(DISTINCT needed) FROM items)) AS needed FROM docs
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS covered, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS names FROM (
        SELECT doc_id, item_id, unnest(range(own.start, own.start + own.size)) AS place
        FROM {_windows("sized", "doc_id", "needed")} AS own JOIN {_windows("items", "item_id", "needed")} USING (run)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
    sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (SELECT * FROM {_windows("docs", "doc_id", "13")} QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

MIXING_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, CAST(1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER fuller - source_size) AS DOUBLE)
        / (sum(weight) OVER () - sum(weight) OVER fuller + weight) AS level
    FROM sources WINDOW fuller AS (ORDER BY source_size / weight, source)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""
