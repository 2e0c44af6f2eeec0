SELECT * FROM analog_admitted
