-- Each document's counts for the base quality rules, and whether it fails them.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_order, lead(word, 2) OVER in_order] AS three
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM document_words)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
