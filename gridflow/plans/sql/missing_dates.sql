-- Days inside each site's reporting span without any reading.
SELECT site_id, day FROM (SELECT site_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day,
    first_day, last_day
  FROM (SELECT site_id, min(day) AS first_day, max(day) AS last_day FROM grid_readings GROUP BY site_id) s) sp
WHERE (site_id, day) NOT IN (SELECT DISTINCT (site_id, day) FROM grid_readings)
