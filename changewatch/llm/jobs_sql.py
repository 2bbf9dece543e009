"""DuckDB reference queries used by the tests to verify the rule-based output columns of ``jobs``."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_METRICS = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM cut LEFT JOIN repeats USING (doc_id)
"""

DOCUMENT_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(len({_WORDS})) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
