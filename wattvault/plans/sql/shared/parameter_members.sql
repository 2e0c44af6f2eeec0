SELECT DISTINCT kks_id_param, signal_indx AS num_sign
FROM link_signals WHERE kks_id_param <> '' AND signal_indx IS NOT NULL
