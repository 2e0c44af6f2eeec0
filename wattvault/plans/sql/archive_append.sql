SELECT sub_sys, load_day, count(*) AS row_count
FROM (FROM discrete_admitted UNION ALL BY NAME FROM discrete_archive) GROUP BY ALL
