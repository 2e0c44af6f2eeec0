SELECT sub_sys, signal_indx AS num_sign, rtrim(kks_id_signal, ' ') AS kks_id_signal, dimension
FROM selected_signals
WHERE signal_indx IS NOT NULL AND length(rtrim(kks_id_signal, ' ')) <= 25
