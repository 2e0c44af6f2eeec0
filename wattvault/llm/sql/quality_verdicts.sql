WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word = lag(word) OVER along AS echoes,
           list(word) OVER (along ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, eight) > 1),
         range(8) AS steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',',
               CASE WHEN n_words < 20 THEN 'too_short' END,
               CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_passages' END,
               CASE WHEN 100 * n_symbols > 20 * n_words THEN 'symbols' END,
               CASE WHEN 100 * n_dup_lines > 50 * len(lines) THEN 'duplicate_lines' END,
               CASE WHEN 100 * echoed.n > 30 * n_words THEN 'echoes' END,
               CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END
           ) AS failed_rules
    FROM split
    LEFT JOIN repeats USING (row_no)
    LEFT JOIN (SELECT row_no, count_if(echoes) AS n FROM windows GROUP BY 1) AS echoed USING (row_no)
), hosts AS (
    SELECT source, count(*) AS total, count(*) FILTER (failed_rules <> '') AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(failures / total) AS mean_rate, var_pop(failures / total) AS spread,
           avg(1 / total) AS chance
    FROM hosts
), prior AS (
    SELECT mean_rate, (spread / (mean_rate * (1 - mean_rate)) - chance) / (1 - chance) AS correlation,
           CASE WHEN spread > 0 AND chance < 1 AND correlation > 0
                THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM moments
), rates AS (
    SELECT source, (failures + mean_rate * strength) / (total + strength) AS rate,
           rate > greatest(0.5, mean_rate + 2 * sqrt(rate * (1 - rate) / (total + strength + 1)))
               AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept,
       failed_rules, rate AS host_failure_rate
FROM measured LEFT JOIN rates USING (source)
