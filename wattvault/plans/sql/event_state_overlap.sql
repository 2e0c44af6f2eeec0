SELECT family, sub_sys, load_day,
       count(*) FILTER (states = 0) AS event_only,
       count(*) FILTER (events = 0) AS state_only,
       count(*) FILTER (events > 0 AND states > 0) AS in_both,
       sum(greatest(events - 1, 0))::BIGINT AS event_repeats,
       sum(greatest(states - 1, 0))::BIGINT AS state_repeats
FROM all_merged GROUP BY ALL
