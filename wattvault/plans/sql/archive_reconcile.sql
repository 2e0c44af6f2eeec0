WITH archived AS (
    SELECT sub_sys, load_day, time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
           rtrim(kks_id_signal, ' ') AS kks_id_signal
    FROM analog_archive SEMI JOIN analog_merged USING (sub_sys, load_day)
), expected AS (
    SELECT * EXCLUDE (time_normal)
    FROM analog_admitted SEMI JOIN analog_archive USING (sub_sys, load_day)
), matched AS (
    SELECT coalesce(a.fields, e.fields) AS fields, e.wanted, coalesce(copies, 0) AS copies
    FROM (SELECT archived AS fields, count(*) AS copies FROM archived GROUP BY ALL) a
    FULL JOIN (SELECT expected AS fields, true AS wanted FROM expected) e
        ON a.fields IS NOT DISTINCT FROM e.fields
)
SELECT CASE WHEN wanted IS NULL THEN 'extra' WHEN copies = 0 THEN 'missing' ELSE 'repeated' END
           AS finding,
       unnest(fields), copies AS archived_copies
FROM matched WHERE wanted IS NULL OR copies <> 1
