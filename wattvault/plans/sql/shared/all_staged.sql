-- State codes are called "code" here, so that they are not rounded to the floats of analog data.
SELECT 'analog' AS family, 'event' AS kind, * FROM analog_event
UNION ALL BY NAME
SELECT 'analog' AS family, 'state' AS kind, * FROM analog_state
UNION ALL BY NAME
SELECT 'discrete' AS family, 'event' AS kind, * RENAME (data AS code) FROM discrete_event
UNION ALL BY NAME
SELECT 'discrete' AS family, 'state' AS kind, * RENAME (data AS code) FROM discrete_state
