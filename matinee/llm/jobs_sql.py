"""Brute-force reference implementations of corpus jobs in DuckDB SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_RULE_VERDICTS = r"""
WITH worded AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM worded)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), counted AS (
    SELECT doc_id, lang, source, len(words) AS n_words, n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM worded LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
), measured AS (
    SELECT doc_id, lang, source, place, measure, value, least_spread,
           if(value > 0, 0.99 * pow(1.01 / 0.99, ceil(ln(value) / ln(1.01 / 0.99))), 0) AS sketched
    FROM counted, LATERAL (VALUES
        (1, 'word_length', word_chars / n_words, 0.5), (2, 'symbols', n_symbols / n_words, 0.03),
        (3, 'capitals', n_capitals / word_chars, 0.05), (4, 'repeated_lines', n_dup_lines / n_lines, 0.12),
        (5, 'repeated_words', n_repeat_words / n_words, 0.12)
    ) measures(place, measure, value, least_spread)
    WHERE n_words > 0
), fenced AS (
    SELECT *, CASE WHEN count(*) OVER of_source >= 50 THEN quantile_disc(sketched, [0.25, 0.75]) OVER of_source
                   WHEN count(*) OVER of_language >= 50 THEN quantile_disc(sketched, [0.25, 0.75]) OVER of_language
                   ELSE quantile_disc(sketched, [0.25, 0.75]) OVER (PARTITION BY measure) END AS quartiles,
           3 * greatest(quartiles[2] - quartiles[1], least_spread) AS margin
    FROM measured
    WINDOW of_source AS (PARTITION BY measure, lang, source), of_language AS (PARTITION BY measure, lang)
), outliers AS (
    SELECT doc_id, string_agg(measure, ',' ORDER BY place) AS measures FROM fenced
    WHERE value > quartiles[2] + margin OR measure = 'word_length' AND value < quartiles[1] - margin
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND measures IS NULL AS kept, coalesce(measures, '') AS outlying
FROM counted LEFT JOIN outliers USING (doc_id)
"""
