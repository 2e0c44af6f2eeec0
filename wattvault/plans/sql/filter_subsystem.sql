SELECT * EXCLUDE (signal_name) FROM link_signals WHERE sub_sys = 10
