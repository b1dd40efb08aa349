-- Fetch attempts for sites unknown or not active on the requested day.
SELECT site_id, day, reason, n_attempts FROM (
  SELECT p.site_id, p.day, p.n_attempts,
    CASE WHEN s.site_id IS NULL THEN 'unknown_site'
         WHEN p.day < s.commissioned THEN 'not_commissioned'
         WHEN s.retired IS NOT NULL AND p.day > s.retired THEN 'retired' END AS reason
  FROM (SELECT site_id, day, count(*) AS n_attempts FROM feed_payloads GROUP BY site_id, day) p
  LEFT JOIN grid_sites s USING (site_id)) x
WHERE reason IS NOT NULL
