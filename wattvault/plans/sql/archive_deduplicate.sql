SELECT family, sub_sys, load_day, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       max(copies) AS max_copies
FROM (SELECT * EXCLUDE (time_normal, kks_id_signal), rtrim(kks_id_signal, ' '), count(*) AS copies
      FROM all_archived GROUP BY ALL)
GROUP BY ALL
