-- Field names the feed catalog does not list for their feed.
SELECT feed, field_name, count(DISTINCT reading_id) AS n_readings, count(DISTINCT site_id) AS n_sites,
  min(day) AS first_day, max(day) AS last_day
FROM grid_readings r
WHERE NOT EXISTS (SELECT 1 FROM feed_fields f WHERE f.field_name = r.field_name AND f.feed = r.feed)
GROUP BY feed, field_name
