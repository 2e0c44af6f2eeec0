SELECT num_sign, name AS kks_id_signal, first_time, last_time, row_count,
       row_number() OVER (PARTITION BY num_sign ORDER BY last_time DESC, name DESC) = 1
           AS is_latest,
       EXISTS (FROM link_signals l
               WHERE signal_indx = num_sign AND rtrim(l.kks_id_signal, ' ') = name) AS in_catalog
FROM (SELECT num_sign, rtrim(kks_id_signal, ' ') AS name, min(time) AS first_time,
             max(time) AS last_time, count(*) AS row_count
      FROM all_archived WHERE num_sign IS NOT NULL AND kks_id_signal IS NOT NULL GROUP BY ALL)
