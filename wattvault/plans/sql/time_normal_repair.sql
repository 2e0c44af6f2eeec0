SELECT family, sub_sys, load_day, num_sign, time, mcs, stored AS old_normal, correct AS time_normal,
       floor((epoch_us(stored) - epoch_us(correct)) / 1000000)::BIGINT AS offset_seconds,
       date_trunc('month', stored) <> date_trunc('month', correct) AS month_changes
FROM (SELECT * RENAME (time_normal AS stored), make_timestamp(time::BIGINT * 1000000) AS correct
      FROM all_archived)
WHERE stored <> correct
