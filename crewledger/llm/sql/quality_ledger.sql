WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT
        doc_id,
        place,
        word = lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS is_echo,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words FROM repeated, range(8) AS steps (step) GROUP BY doc_id
), echoes AS (
    SELECT doc_id, count(*) AS echo_words FROM windows WHERE is_echo GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        coalesce(echo_words, 0) AS n_echo_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines,
        len(regexp_extract_all(whole, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(whole, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) AS n_broken_chars
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN echoes USING (doc_id)
), judged AS (
    SELECT
        *,
        (
            if(n_words < 20, 1, 0)
            + if(100 * n_repeat_words > 30 * n_words, 2, 0)
            + if(100 * n_dup_lines > 50 * n_lines, 4, 0)
            + if(100 * n_symbols > 10 * n_words, 8, 0)
            + if(100 * n_non_letters > 40 * word_chars, 16, 0)
            + if(100 * n_capitals > 40 * word_chars, 32, 0)
            + if(word_chars < 2 * n_words, 64, 0)
            + if(word_chars > 15 * n_words, 128, 0)
            + if(100 * n_broken_chars > word_chars, 256, 0)
            + if(100 * n_bullet_lines > 90 * n_lines, 512, 0)
            + if(100 * n_ellipsis_lines > 30 * n_lines, 1024, 0)
            + if(100 * n_echo_words > 30 * n_words, 2048, 0)
        )::BIGINT AS failure_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failure_bits & 3) <> 0 AS base_failed,
    failure_bits IN (0, 512, 1024, 1536) AS kept,
    n_echo_words, n_lines, n_bullet_lines, n_ellipsis_lines, n_non_letters, n_capitals, n_broken_chars, failure_bits,
    '2' AS policy_version
FROM judged
