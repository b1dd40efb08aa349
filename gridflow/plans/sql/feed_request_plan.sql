-- One request per active site, day and feed over the landed day range.
SELECT s.site_id, upper(trim(s.zone_code)) AS zone_code, d.day, f.feed
FROM grid_sites s
CROSS JOIN (SELECT min(day) AS lo, max(day) AS hi FROM feed_payloads) r
CROSS JOIN LATERAL (
  SELECT CAST(unnest(generate_series(greatest(r.lo, s.commissioned),
                                     CASE WHEN s.retired IS NULL THEN r.hi ELSE least(r.hi, s.retired) END,
                                     INTERVAL 1 DAY)) AS DATE) AS day) d
CROSS JOIN (SELECT unnest(['co2', 'demand', 'generation', 'interconnection']) AS feed) f
