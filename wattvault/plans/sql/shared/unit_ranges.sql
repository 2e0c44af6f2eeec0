SELECT dimension, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES ('А', 335, 346), ('кВ', -280, 280), ('Гц', 49.8, 50.2),
             ('МВт', 170, 220), ('МВА', 450, 580), ('МВАр', -180, 150)) AS t(dimension, low, high)
