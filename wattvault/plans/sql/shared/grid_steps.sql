SELECT * FROM (VALUES (10, 'analog', 5), (80, 'analog', 150),
                      (16, 'discrete', 3600), (85, 'discrete', 3600)) AS t(sub_sys, family, step)
