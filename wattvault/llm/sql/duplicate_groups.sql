WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable(row_no, reached_id) AS (
    SELECT row_no, doc_id FROM split
    UNION
    SELECT other, reached_id FROM reachable JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM split JOIN reachable USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM sized) USING (row_no)
GROUP BY row_no, doc_id, size
