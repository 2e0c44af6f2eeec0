SELECT * FROM load_outcomes
SEMI JOIN (FROM last_attempts WHERE task = 'stage' AND last_outcome = 'success')
    USING (sub_sys, load_day)
ANTI JOIN all_archived USING (family, sub_sys, load_day)
WHERE load_day >= DATE '2025-10-26'
