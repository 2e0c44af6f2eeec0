SELECT sub_sys, load_day, (epoch(load_day) + unnest(range(0, 86400, step)))::INT AS time_page
FROM (SELECT DISTINCT sub_sys, load_day FROM all_staged) JOIN grid_steps USING (sub_sys)
