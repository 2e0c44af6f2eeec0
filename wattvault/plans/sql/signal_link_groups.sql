WITH RECURSIVE reached(signal_indx, other) AS (
    SELECT DISTINCT signal_indx, signal_indx FROM link_signals WHERE signal_indx IS NOT NULL
    UNION
    SELECT sign_b, other FROM reached JOIN peer_links ON sign_a = signal_indx AND other < sign_b
), grouped AS (
    SELECT signal_indx, min(other) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT signal_indx) AS group_signals,
           count(DISTINCT kks_id_param) AS group_params
    FROM grouped LEFT JOIN parameter_members ON num_sign = signal_indx GROUP BY ALL
)
SELECT * FROM grouped JOIN sizes USING (group_id)
