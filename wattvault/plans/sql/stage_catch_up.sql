WITH calendar AS (
    SELECT sub_sys, 86400 // step AS ticks, DATE '2025-10-26' + unnest(range(11))::INT AS load_day
    FROM grid_steps
)
SELECT sub_sys, load_day,
       (SELECT count(*) FROM usable_signals s WHERE s.sub_sys = c.sub_sys) AS catalog_rows,
       ticks,
       (SELECT count(*) FROM usable_signals s WHERE s.sub_sys = c.sub_sys) * ticks AS state_rows,
       (SELECT count(*) FROM usable_signals s WHERE s.sub_sys = c.sub_sys AND s.sub_sys <> 80)
           * ticks AS event_rows
FROM calendar c
ANTI JOIN (FROM last_attempts WHERE task = 'stage' AND last_outcome = 'success')
    USING (sub_sys, load_day)
