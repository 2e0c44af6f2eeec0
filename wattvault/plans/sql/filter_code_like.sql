SELECT * EXCLUDE (signal_name) FROM link_signals WHERE regexp_matches(kks_id_signal, '[Ee][Nn]6')
