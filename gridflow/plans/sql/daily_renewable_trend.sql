-- Plain mean of the hourly renewable ratios per site-day.
SELECT site_id, day, avg(renewable_ratio) AS avg_renewable_ratio,
  CAST(count(renewable_ratio) AS INTEGER) AS n_ratio
FROM (SELECT site_id, day, time, solar, wind, actual_demand, inter_ewic, inter_grnlk, interconnection,
  hour, renewable_ratio, energy_status, interconnection_status, import_dependency,
  CASE WHEN interconnection_status = 'Import' AND energy_status = 'Low Renewable' THEN 'High Carbon Risk'
       WHEN interconnection_status = 'Export' AND energy_status = 'High Renewable' THEN 'Green Export'
       ELSE 'Balanced' END AS sustainability_status
FROM (
  SELECT *,
    CASE WHEN renewable_ratio IS NULL THEN 'Unknown' WHEN renewable_ratio > 0.6 THEN 'High Renewable'
         WHEN renewable_ratio > 0.3 THEN 'Medium Renewable' ELSE 'Low Renewable' END AS energy_status
  FROM (
    SELECT *,
      CAST(hour(time) AS INTEGER) AS hour,
      CASE WHEN actual_demand = 0 THEN NULL ELSE (wind + solar) / actual_demand END AS renewable_ratio,
      CASE WHEN actual_demand = 0 THEN NULL ELSE interconnection / actual_demand END AS import_dependency,
      CASE WHEN interconnection IS NULL THEN 'Unknown' WHEN interconnection > 0 THEN 'Import'
           WHEN interconnection < 0 THEN 'Export' ELSE 'Neutral' END AS interconnection_status
    FROM (SELECT s.site_id, s.day, s.h AS time, l.solar, l.wind, l.actual_demand, l.inter_ewic, l.inter_grnlk, l.interconnection
FROM (
  SELECT site_id, day, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h
  FROM (SELECT site_id, day, min(h) AS lo, max(h) AS hi
        FROM (SELECT site_id, day, date_trunc('hour', time) AS h FROM (SELECT site_id, day, time,
    CASE WHEN count(solar) OVER w = 0 THEN 0.0 ELSE solar END AS solar,
    CASE WHEN count(wind) OVER w = 0 THEN 0.0 ELSE wind END AS wind,
    CASE WHEN count(actual_demand) OVER w = 0 THEN 0.0 ELSE actual_demand END AS actual_demand,
    CASE WHEN count(inter_ewic) OVER w = 0 THEN 0.0 ELSE inter_ewic END AS inter_ewic,
    CASE WHEN count(inter_grnlk) OVER w = 0 THEN 0.0 ELSE inter_grnlk END AS inter_grnlk,
    CASE WHEN count(interconnection) OVER w = 0 THEN 0.0 ELSE interconnection END AS interconnection
  FROM (
    SELECT site_id, day, t AS time,
      avg(value) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
      avg(value) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
      avg(value) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
      avg(value) FILTER (WHERE field_name = 'INTER_EWIC') AS inter_ewic,
      avg(value) FILTER (WHERE field_name = 'INTER_GRNLK') AS inter_grnlk,
      avg(value) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection
    FROM (
      SELECT *, CASE
      WHEN regexp_full_match(trim(effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(effective_time), 1, 2) || ' ' || substr(trim(effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS t
      FROM (SELECT DISTINCT * FROM (SELECT * FROM grid_readings
   WHERE day >= (SELECT max(day) - 29 FROM grid_readings) AND day <= (SELECT max(day) FROM grid_readings))) r
      WHERE feed IN ('generation', 'demand', 'interconnection')
        AND (site_id, day) IN (
          SELECT (site_id, day) FROM (SELECT * FROM grid_readings
   WHERE day >= (SELECT max(day) - 29 FROM grid_readings) AND day <= (SELECT max(day) FROM grid_readings)) GROUP BY site_id, day
          HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('generation', 'demand', 'interconnection')) = 3)
    ) p
    WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY site_id, day, t
  ) wide
  WINDOW w AS (PARTITION BY site_id, day)) a) b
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
  FROM (SELECT site_id, day, time,
    CASE WHEN count(solar) OVER w = 0 THEN 0.0 ELSE solar END AS solar,
    CASE WHEN count(wind) OVER w = 0 THEN 0.0 ELSE wind END AS wind,
    CASE WHEN count(actual_demand) OVER w = 0 THEN 0.0 ELSE actual_demand END AS actual_demand,
    CASE WHEN count(inter_ewic) OVER w = 0 THEN 0.0 ELSE inter_ewic END AS inter_ewic,
    CASE WHEN count(inter_grnlk) OVER w = 0 THEN 0.0 ELSE inter_grnlk END AS inter_grnlk,
    CASE WHEN count(interconnection) OVER w = 0 THEN 0.0 ELSE interconnection END AS interconnection
  FROM (
    SELECT site_id, day, t AS time,
      avg(value) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
      avg(value) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
      avg(value) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
      avg(value) FILTER (WHERE field_name = 'INTER_EWIC') AS inter_ewic,
      avg(value) FILTER (WHERE field_name = 'INTER_GRNLK') AS inter_grnlk,
      avg(value) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection
    FROM (
      SELECT *, CASE
      WHEN regexp_full_match(trim(effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(effective_time), 1, 2) || ' ' || substr(trim(effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS t
      FROM (SELECT DISTINCT * FROM (SELECT * FROM grid_readings
   WHERE day >= (SELECT max(day) - 29 FROM grid_readings) AND day <= (SELECT max(day) FROM grid_readings))) r
      WHERE feed IN ('generation', 'demand', 'interconnection')
        AND (site_id, day) IN (
          SELECT (site_id, day) FROM (SELECT * FROM grid_readings
   WHERE day >= (SELECT max(day) - 29 FROM grid_readings) AND day <= (SELECT max(day) FROM grid_readings)) GROUP BY site_id, day
          HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('generation', 'demand', 'interconnection')) = 3)
    ) p
    WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY site_id, day, t
  ) wide
  WINDOW w AS (PARTITION BY site_id, day)) x
  GROUP BY site_id, day, date_trunc('hour', time)
) l ON l.site_id = s.site_id AND l.day = s.day AND l.h = s.h) f
  ) l
) e) m GROUP BY site_id, day
