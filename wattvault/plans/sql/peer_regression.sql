WITH paired AS (
    SELECT sign_a, sign_b, a.hour < 1761609600 AS trains, a.level AS y, b.level AS x
    FROM peer_links
    JOIN hourly_means a ON a.num_sign = sign_a
    JOIN hourly_means b ON b.num_sign = sign_b AND b.hour = a.hour
    WHERE sign_a <> sign_b
), fits AS (
    SELECT sign_a, sign_b, count(*) AS train_hours, round(abs(corr(y, x)), 12) AS strength,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM paired WHERE trains GROUP BY ALL
    HAVING count(*) >= 24 AND min(x) < max(x) AND min(y) < max(y)
), best AS (
    FROM fits QUALIFY row_number() OVER (PARTITION BY sign_a ORDER BY strength DESC, sign_b) = 1
)
SELECT sign_a AS num_sign, sign_b AS peer_sign, train_hours, slope, intercept,
       count(*) FILTER (NOT trains) AS test_hours,
       sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT trains)) AS test_rmse
FROM best JOIN paired USING (sign_a, sign_b) GROUP BY ALL
