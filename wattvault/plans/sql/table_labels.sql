SELECT sub_sys, load_day, 'tmp_' || label || '_event' AS event_table,
       'tmp_' || label || '_state' AS state_table, 'tmp_' || label || '_time' AS page_table,
       'data_' || label AS merged_table, 'ext_data_' || sub_sys AS external_table,
       concat_ws('_', 'data', sub_sys, year(load_day)) AS archive_table
FROM (SELECT DISTINCT sub_sys, load_day, sub_sys || strftime(load_day, '_%Y_%m_%d') AS label
      FROM all_staged)
