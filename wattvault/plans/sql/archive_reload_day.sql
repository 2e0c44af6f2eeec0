WITH old AS (
    SELECT * EXCLUDE (time_normal) REPLACE (rtrim(kks_id_signal, ' ') AS kks_id_signal)
    FROM analog_archive
), new AS (
    SELECT * EXCLUDE (time_normal) FROM analog_admitted WHERE load_day = DATE '2025-10-31'
), results AS (
    SELECT unnest(['append', 'replace']) AS write_mode, * FROM new
    UNION ALL BY NAME
    SELECT 'append' AS write_mode, * FROM old
    UNION ALL BY NAME
    SELECT 'replace' AS write_mode, * FROM old
    ANTI JOIN (FROM analog_merged WHERE load_day = DATE '2025-10-31') USING (sub_sys, load_day)
)
SELECT write_mode, sub_sys, load_day, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM results GROUP BY ALL) GROUP BY ALL
