WITH filled AS (
    SELECT sub_sys, num_sign, step, floor(time / 86400)::INT AS day,
           count(DISTINCT floor(time / step)) AS slots
    FROM all_archived JOIN grid_steps USING (sub_sys)
    WHERE num_sign IS NOT NULL AND coalesce(data, code) IS NOT NULL GROUP BY ALL
), days AS (
    SELECT sub_sys, num_sign, step, unnest(generate_series(min(day), max(day)))::INT AS day
    FROM filled GROUP BY sub_sys, num_sign, step
)
SELECT sub_sys, num_sign, DATE '1970-01-01' + day AS reading_day, 86400 // step AS expected_slots,
       coalesce(slots, 0) AS filled_slots, filled_slots / expected_slots AS completeness
FROM days LEFT JOIN filled USING (sub_sys, num_sign, step, day)
