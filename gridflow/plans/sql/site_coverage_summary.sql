-- Per registered site: reporting span, days with data, complete and missing days.
SELECT s.site_id, s.site_code, upper(trim(s.zone_code)) AS zone_code, d.first_day, d.last_day,
  CAST(coalesce(d.n_days, 0) AS INTEGER) AS n_days,
  CAST(coalesce(d.n_complete, 0) AS INTEGER) AS n_complete,
  CAST(coalesce(d.last_day - d.first_day + 1 - d.n_days, 0) AS INTEGER) AS n_missing
FROM grid_sites s LEFT JOIN (
  SELECT site_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    count(*) FILTER (WHERE n_feeds = 4) AS n_complete
  FROM (SELECT site_id, day,
          count(DISTINCT feed) FILTER (WHERE feed IN ('co2', 'demand', 'generation', 'interconnection')) AS n_feeds
        FROM grid_readings GROUP BY site_id, day) x
  GROUP BY site_id) d USING (site_id)
