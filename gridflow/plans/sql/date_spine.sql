-- Every calendar day of each site's reporting span.
SELECT site_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day,
    first_day, last_day
  FROM (SELECT site_id, min(day) AS first_day, max(day) AS last_day FROM grid_readings GROUP BY site_id) s
