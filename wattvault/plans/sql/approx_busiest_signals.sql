SELECT (row_number() OVER (ORDER BY count(*) DESC, num_sign))::INT AS busy_rank, num_sign,
       count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM all_archived WHERE num_sign IS NOT NULL GROUP BY num_sign QUALIFY busy_rank <= 20
