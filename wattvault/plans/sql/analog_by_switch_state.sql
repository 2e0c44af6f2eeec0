WITH settled AS (
    SELECT num_sign AS sign_a, time::HUGEINT * 4294967296 + mcs AS instant, max(data) AS state
    FROM discrete_readings GROUP BY ALL
), measured AS (
    SELECT sign_a, sign_b, time::HUGEINT * 4294967296 + mcs AS instant, data
    FROM analog_readings JOIN peer_links ON num_sign = sign_b
)
SELECT sign_a AS switch_sign, sign_b AS analog_sign, state AS switch_state, count(*) AS readings,
       min(data) AS min_data, max(data) AS max_data, avg(data::DOUBLE) AS mean_data
FROM measured ASOF JOIN settled USING (sign_a, instant) GROUP BY ALL
