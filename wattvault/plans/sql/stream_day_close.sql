WITH lines AS (
    SELECT *, reason IS NULL AS good FROM checked_lines WHERE sub_sys IN (10, 80)
), paged AS (
    SELECT load_day, count(DISTINCT time) AS n FROM lines
    WHERE good AND sub_sys = 10 AND time % 5 = 0 GROUP BY load_day
)
SELECT sub_sys, load_day, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good AND sub_sys = 10) AS event_rows,
       count(*) FILTER (good AND (sub_sys = 80 OR time % 5 = 0)) AS state_rows,
       coalesce(any_value(n), 0) AS pages,
       count(DISTINCT (time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal))
           FILTER (good AND time >= 1759276800 AND time < 1767225599) AS archived_rows
FROM lines LEFT JOIN paged USING (load_day) GROUP BY sub_sys, load_day
