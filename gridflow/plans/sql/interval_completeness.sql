-- Share of each day's expected 15-minute intervals with usable readings.
WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(trim(effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(effective_time), 1, 2) || ' ' || substr(trim(effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS t
  FROM (SELECT DISTINCT * FROM grid_readings)
),
usable AS (
  SELECT site_id, day, feed, t FROM (
    SELECT DISTINCT site_id, day, feed, t, field_name FROM parsed
    WHERE value IS NOT NULL AND NOT isnan(value) AND CAST(t AS DATE) = day
      AND (feed, field_name) IN (('generation', 'SOLAR_ACTUAL'), ('generation', 'WIND_ACTUAL'), ('demand', 'SYSTEM_DEMAND'),
                                 ('interconnection', 'INTER_NET_ROI'), ('co2', 'CO2_EMISSIONS')))
  GROUP BY ALL HAVING count(*) = CASE feed WHEN 'generation' THEN 2 ELSE 1 END
),
days AS (
  SELECT site_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM grid_readings GROUP BY site_id
),
expected AS (
  SELECT site_id, day, feed, CAST(day AS TIMESTAMP) + q * INTERVAL 15 MINUTE AS t
  FROM days, (VALUES ('generation'), ('demand'), ('interconnection'), ('co2')) f(feed), range(96) r(q)
  WHERE NOT EXISTS (SELECT 1 FROM clock_changes c WHERE c.kind = 'skipped'
    AND CAST(day AS TIMESTAMP) + q * INTERVAL 15 MINUTE >= c.starts_at AND CAST(day AS TIMESTAMP) + q * INTERVAL 15 MINUTE < c.ends_at)
)
SELECT e.site_id, e.day, e.feed, CAST(count(*) AS INTEGER) AS n_expected, CAST(count(u.t) AS INTEGER) AS n_usable,
  count(u.t) / count(*) AS completeness
FROM expected e LEFT JOIN usable u USING (site_id, day, feed, t)
GROUP BY ALL
