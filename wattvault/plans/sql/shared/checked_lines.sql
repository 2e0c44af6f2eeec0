WITH split AS (
    SELECT *, regexp_extract_all(CASE WHEN sub_sys = 80 THEN ',' ELSE ',,' END || csv_line,
                                 ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw
    FROM analog_csv
), unquoted AS (
    SELECT *, [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END
               FOR x IN raw] AS f
    FROM split
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN x END FOR x IN f] AS digits,
           try_cast(digits[1] AS INT) AS time_page,
           try_cast(digits[2] AS INT) AS time,
           try_cast(digits[3] AS INT) AS mcs,
           try_cast(digits[4] AS BIGINT) AS num_sign,
           CASE WHEN f[5] IN ('NaN', 'Infinity', '-Infinity')
                  OR regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(f[5] AS FLOAT))
                THEN try_cast(f[5] AS FLOAT) END AS data,
           try_cast(digits[6] AS SMALLINT) AS bzone,
           try_cast(digits[7] AS SMALLINT) AS isevnt,
           try_cast(digits[8] AS SMALLINT) AS bstate,
           try_cast(digits[9] AS SMALLINT) AS bsrc,
           CASE WHEN length(rtrim(f[10], ' ')) <= 25 THEN rtrim(f[10], ' ') END AS kks_id_signal
    FROM unquoted
)
SELECT *,
       CASE WHEN f[1] IS NOT NULL AND time_page IS NULL THEN 'time_page'
            WHEN f[2] IS NOT NULL AND time IS NULL THEN 'time'
            WHEN f[3] IS NOT NULL AND mcs IS NULL THEN 'mcs'
            WHEN f[4] IS NOT NULL AND num_sign IS NULL THEN 'num_sign'
            WHEN f[5] IS NOT NULL AND data IS NULL THEN 'data'
            WHEN f[6] IS NOT NULL AND bzone IS NULL THEN 'bzone'
            WHEN f[7] IS NOT NULL AND isevnt IS NULL THEN 'isevnt'
            WHEN f[8] IS NOT NULL AND bstate IS NULL THEN 'bstate'
            WHEN f[9] IS NOT NULL AND bsrc IS NULL THEN 'bsrc'
            WHEN f[10] IS NOT NULL AND kks_id_signal IS NULL THEN 'kks_id_signal' END AS invalid,
       CASE WHEN coalesce(csv_line, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match(',' || csv_line, '(,("([^"]|"")*"|[^",\r\n]*))+')
                THEN 'quoting'
            WHEN len(raw) <> 10 THEN 'field_count'
            WHEN invalid IS NOT NULL THEN 'value' END AS reason
FROM typed
