SELECT family, sub_sys, load_day,
       count(*) FILTER (fits AND time >= 1759276800 AND time < 1798761599) AS rows_released,
       count(*) - rows_released AS rows_held
FROM all_screened WHERE NOT admitted GROUP BY family, sub_sys, load_day
