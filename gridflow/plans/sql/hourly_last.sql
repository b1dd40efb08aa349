-- Hourly rows per site-day, each column its last non-missing value in the hour.
SELECT s.site_id, s.day, s.h AS time, l.solar, l.wind, l.actual_demand, l.inter_ewic, l.inter_grnlk, l.interconnection
FROM (
  SELECT site_id, day, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h
  FROM (SELECT site_id, day, min(h) AS lo, max(h) AS hi
        FROM (SELECT site_id, day, date_trunc('hour', time) AS h FROM (WITH parsed AS (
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
  WHERE feed IN ('generation', 'demand', 'interconnection')
),
valid AS (
  SELECT * FROM parsed WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT site_id, day, t AS time,
  avg(value) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
  avg(value) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
  avg(value) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
  avg(value) FILTER (WHERE field_name = 'INTER_EWIC') AS inter_ewic,
  avg(value) FILTER (WHERE field_name = 'INTER_GRNLK') AS inter_grnlk,
  avg(value) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection
FROM valid
GROUP BY site_id, day, t) a) b
        GROUP BY site_id, day) span
) s
LEFT JOIN (
  SELECT site_id, day, date_trunc('hour', time) AS h,
    arg_max(solar, time) FILTER (WHERE solar IS NOT NULL) AS solar,
    arg_max(wind, time) FILTER (WHERE wind IS NOT NULL) AS wind,
    arg_max(actual_demand, time) FILTER (WHERE actual_demand IS NOT NULL) AS actual_demand,
    arg_max(inter_ewic, time) FILTER (WHERE inter_ewic IS NOT NULL) AS inter_ewic,
    arg_max(inter_grnlk, time) FILTER (WHERE inter_grnlk IS NOT NULL) AS inter_grnlk,
    arg_max(interconnection, time) FILTER (WHERE interconnection IS NOT NULL) AS interconnection
  FROM (WITH parsed AS (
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
  WHERE feed IN ('generation', 'demand', 'interconnection')
),
valid AS (
  SELECT * FROM parsed WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT site_id, day, t AS time,
  avg(value) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
  avg(value) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
  avg(value) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
  avg(value) FILTER (WHERE field_name = 'INTER_EWIC') AS inter_ewic,
  avg(value) FILTER (WHERE field_name = 'INTER_GRNLK') AS inter_grnlk,
  avg(value) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection
FROM valid
GROUP BY site_id, day, t) x
  GROUP BY site_id, day, date_trunc('hour', time)
) l ON l.site_id = s.site_id AND l.day = s.day AND l.h = s.h
