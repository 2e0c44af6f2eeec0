SELECT task, sub_sys, interval_start::DATE AS load_day,
       count(*) AS attempts, arg_max(outcome, run_id) AS last_outcome
FROM load_runs GROUP BY ALL
