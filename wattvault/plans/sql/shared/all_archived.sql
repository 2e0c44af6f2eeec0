SELECT 'analog' AS family, * FROM analog_archive
UNION ALL BY NAME
SELECT 'discrete' AS family, * RENAME (data AS code) FROM discrete_archive
