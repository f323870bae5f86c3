"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_LEDGER_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
), parts AS (
    SELECT doc_id, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(text, '\PL', '', 'g')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, CAST(
          if(n_words < 50, 1, 0)
        + if(100 * n_repeat_words > 50 * n_words, 2, 0)
        + if(100 * n_symbols > 10 * n_words, 4, 0)
        + if(100 * n_dup_lines > 50 * n_lines, 8, 0)
        + if(word_chars < 3 * n_words, 16, 0)
        + if(word_chars > 12 * n_words, 32, 0)
        + if(100 * n_capitals > 50 * n_letters, 64, 0)
        + if(100 * n_letters < 50 * word_chars, 128, 0)
        + if(100 * n_repeat_words > 20 * n_words, 256, 0)
        + if(100 * n_dup_lines > 30 * n_lines, 512, 0)
        + if(n_words < 5 * n_lines, 1024, 0)
        + if(n_words > 100000, 2048, 0) AS BIGINT) AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 <> 0 AS base_failed, failures & 255 = 0 AS kept,
       n_lines, n_letters, n_capitals, failures
FROM judged
"""
