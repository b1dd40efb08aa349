-- Deliveries and usable readings per site, day and feed over each site's span.
SELECT sp.site_id, sp.day, f.feed, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_values, 0) AS n_values
FROM (SELECT site_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day,
    first_day, last_day
  FROM (SELECT site_id, min(day) AS first_day, max(day) AS last_day FROM grid_readings GROUP BY site_id) s) sp
CROSS JOIN (SELECT unnest(['co2', 'demand', 'generation', 'interconnection']) AS feed) f
LEFT JOIN (SELECT site_id, day, feed, count(*) AS n_rows, count(*) FILTER (WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)) AS n_values
           FROM (SELECT *, CASE
      WHEN regexp_full_match(trim(effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(effective_time), 1, 2) || ' ' || substr(trim(effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS t
  FROM (SELECT DISTINCT * FROM grid_readings) ) p GROUP BY site_id, day, feed) c
  ON c.site_id = sp.site_id AND c.day = sp.day AND c.feed = f.feed
