WITH winners AS (
    SELECT * FROM analog_admitted WHERE num_sign IS NOT NULL AND mcs IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sub_sys, num_sign, time, mcs
        ORDER BY load_day DESC, data DESC NULLS LAST, bzone DESC NULLS LAST, isevnt DESC NULLS LAST,
                 bstate DESC NULLS LAST, bsrc DESC NULLS LAST, kks_id_signal DESC NULLS LAST) = 1
)
SELECT 'updated' AS action, * FROM winners
SEMI JOIN analog_archive USING (sub_sys, num_sign, time, mcs)
UNION ALL BY NAME
SELECT 'inserted' AS action, * FROM winners
ANTI JOIN analog_archive USING (sub_sys, num_sign, time, mcs)
UNION ALL BY NAME
SELECT 'kept' AS action, * FROM analog_archive
ANTI JOIN winners USING (sub_sys, num_sign, time, mcs)
