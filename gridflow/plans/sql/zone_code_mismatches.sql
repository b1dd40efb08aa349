-- Stored zone codes that are badly written or disagree with the site's zone.
SELECT r.site_id, r.zone_code, upper(trim(r.zone_code)) AS normalised,
  upper(trim(s.zone_code)) AS site_zone,
  CASE WHEN s.site_id IS NULL THEN 'unknown_site'
       WHEN upper(trim(r.zone_code)) = upper(trim(s.zone_code)) THEN 'format' ELSE 'mismatch' END AS kind,
  count(DISTINCT r.reading_id) AS n_readings
FROM grid_readings r LEFT JOIN grid_sites s ON s.site_id = r.site_id
WHERE s.site_id IS NULL OR r.zone_code IS DISTINCT FROM upper(trim(s.zone_code))
GROUP BY r.site_id, r.zone_code, s.site_id, s.zone_code
