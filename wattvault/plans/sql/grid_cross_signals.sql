SELECT sub_sys, DATE '2025-10-26' AS load_day,
       (1761436800 + unnest(range(0, 86400, step)))::INT AS time, num_sign, kks_id_signal, dimension
FROM usable_signals JOIN grid_steps USING (sub_sys)
