SELECT * FROM analog_merged
