-- When each complete site-day had a first reading of every feed.
SELECT site_id, day, ready_at,
  CASE WHEN c = ready_at THEN 'co2' WHEN d = ready_at THEN 'demand'
       WHEN g = ready_at THEN 'generation' ELSE 'interconnection' END AS last_feed,
  last_received_at
FROM (
  SELECT *, greatest(c, d, g, i) AS ready_at FROM (
    SELECT site_id, day,
      min(received_at) FILTER (WHERE feed = 'co2') AS c,
      min(received_at) FILTER (WHERE feed = 'demand') AS d,
      min(received_at) FILTER (WHERE feed = 'generation') AS g,
      min(received_at) FILTER (WHERE feed = 'interconnection') AS i,
      max(received_at) AS last_received_at
    FROM grid_readings GROUP BY site_id, day) f
  WHERE c IS NOT NULL AND d IS NOT NULL AND g IS NOT NULL AND i IS NOT NULL
) r
