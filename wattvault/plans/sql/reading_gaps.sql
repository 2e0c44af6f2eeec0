SELECT family, num_sign, lag(time) OVER (PARTITION BY family, num_sign ORDER BY time) AS gap_start,
       time AS gap_end, gap_end::BIGINT - gap_start AS gap_seconds
FROM (SELECT DISTINCT family, num_sign, time FROM all_archived WHERE num_sign IS NOT NULL)
QUALIFY gap_seconds > 7200
