-- Deliveries stored more than once.
SELECT reading_id, any_value(site_id) AS site_id, any_value(day) AS day, any_value(feed) AS feed,
  count(*) AS copies
FROM grid_readings GROUP BY reading_id HAVING count(*) > 1
