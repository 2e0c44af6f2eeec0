SELECT sign_a, sign_b, count(*) AS hours,
       CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
            THEN corr(a.level, b.level) END AS correlation
FROM peer_links
JOIN hourly_means a ON a.num_sign = sign_a
JOIN hourly_means b ON b.num_sign = sign_b AND b.hour = a.hour
WHERE sign_a < sign_b GROUP BY ALL HAVING count(*) >= 24
