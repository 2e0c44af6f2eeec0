SELECT * FROM link_signals
WHERE kks_id_param IS NOT NULL AND kks_id_signal IS NOT NULL
  AND (sub_sys IN (80, 85) OR sub_sys IN (10, 16) AND regexp_matches(kks_id_signal, '[Ee][Nn]6'))
