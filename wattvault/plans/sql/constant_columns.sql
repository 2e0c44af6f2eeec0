SELECT sub_sys, num_sign, kks_id_signal, mcs, bzone::SMALLINT AS bzone, isevnt::SMALLINT AS isevnt,
       bstate::SMALLINT AS bstate, bsrc::SMALLINT AS bsrc, data::SMALLINT AS data,
       pr::SMALLINT AS pr
FROM usable_signals
JOIN (VALUES (10, 476000, 0, 1, 1, 0, NULL, NULL), (80, 325000, 0, 1, 2, 0, NULL, NULL),
             (16, 476000, NULL, NULL, 1, 0, 2, 2), (85, 0, NULL, NULL, 1, 2, 1, 0))
    AS t(sub_sys, mcs, bzone, isevnt, bstate, bsrc, data, pr) USING (sub_sys)
