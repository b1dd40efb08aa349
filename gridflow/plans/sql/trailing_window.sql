-- Stored readings of the 30 requested days ending at the latest day.
SELECT * FROM grid_readings
WHERE day >= (SELECT max(day) - 29 FROM grid_readings) AND day <= (SELECT max(day) FROM grid_readings)
