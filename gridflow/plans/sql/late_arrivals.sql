-- Readings that arrived more than a day after their requested day ended.
SELECT site_id, day, feed, count(*) AS n_rows,
  count(*) FILTER (WHERE delay > 24.0) AS n_late, max(delay) AS max_delay_hours
FROM (SELECT *, epoch_us(received_at - CAST(day + 1 AS TIMESTAMP)) / 3.6e9 AS delay
      FROM (SELECT DISTINCT * FROM grid_readings) r) d
GROUP BY site_id, day, feed HAVING count(*) FILTER (WHERE delay > 24.0) > 0
