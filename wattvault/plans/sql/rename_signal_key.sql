SELECT signal_indx AS num_sign, kks_id_signal, kks_id_param, sub_sys, dimension FROM link_signals
