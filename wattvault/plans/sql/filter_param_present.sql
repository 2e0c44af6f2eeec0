SELECT * EXCLUDE (signal_name) FROM link_signals WHERE kks_id_param IS NOT NULL
