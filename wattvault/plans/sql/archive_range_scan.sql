-- Moscow time is three hours ahead of UTC all year.
SELECT sub_sys, load_day, make_timestamp((time::BIGINT + 10800) * 1000000) AS local_time,
       time, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       rtrim(kks_id_signal, ' ') AS kks_id_signal
FROM analog_archive
WHERE local_time >= TIMESTAMP '2025-10-25 18:00:00' AND local_time < TIMESTAMP '2025-10-27 06:00:00'
  AND regexp_matches(kks_id_signal, '[Ee][Nn]6')
