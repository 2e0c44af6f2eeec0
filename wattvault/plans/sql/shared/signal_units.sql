SELECT signal_indx AS num_sign, min(dimension) AS dimension
FROM link_signals GROUP BY signal_indx HAVING count(DISTINCT dimension) = 1
