SELECT concat_ws('_', 'data', sub_sys, year(load_day)) AS archive_table,
       date_trunc('month', time_normal)::DATE AS part_month, *
FROM analog_admitted
