SELECT sub_sys, load_day, num_sign, time, make_timestamp(time::BIGINT * 1000000) AS time_normal,
       timezone('Europe/Moscow', to_timestamp(time)) AS local_time
FROM analog_event
