"""DuckDB reference queries used by tests to check the results that can be expressed in SQL."""

RULE_COUNTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
runs AS (
    SELECT row_no, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (FROM runs QUALIFY count(run) OVER (PARTITION BY row_no, run) > 1), range(3) AS t(step)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (row_no)"""

LICENSE_PHRASES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT row_no, place - 1 AS place,
        word || ' ' || lead(word) OVER along AS two,
        two || ' ' || lead(word, 2) OVER along AS three,
        CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
            WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW along AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words"""
