WITH folded AS (
    SELECT *, translate(rtrim(kks_id_signal, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
           count(*) OVER (PARTITION BY signal_indx) AS catalog_rows
    FROM link_signals
), found AS (
    SELECT signal_indx, catalog_rows, if(signal_indx IS NULL, ['no_index'], [
        if(catalog_rows > 1, 'repeated', NULL),
        if(coalesce(code, '') = '', 'no_code', NULL),
        if(length(code) > 25, 'long_code', NULL),
        if(EXISTS (FROM folded o WHERE o.code = f.code AND o.code <> ''
                                   AND o.signal_indx <> f.signal_indx), 'shared_code', NULL),
        if(kks_id_param IS NULL, 'no_param', NULL),
        if(EXISTS (FROM folded o WHERE o.signal_indx = f.signal_indx
                                   AND o.dimension <> f.dimension), 'unit_conflict', NULL),
        if(sub_sys IN (10, 80) AND NOT EXISTS (FROM unit_ranges u WHERE u.dimension = f.dimension),
           'default_unit', NULL)]) AS issues
    FROM folded f
)
SELECT DISTINCT * FROM (SELECT signal_indx, unnest(issues) AS issue, catalog_rows FROM found)
WHERE issue IS NOT NULL
