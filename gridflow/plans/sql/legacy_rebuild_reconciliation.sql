-- Legacy rows against emissions rebuilt from readings, per site-day held by both.
WITH l AS (SELECT site_id, CAST(time AS DATE) AS day, time, actual_demand, interconnection, solar, wind, co2emission,
  renewable_contribution, renewable_percentage, interconnection_status, source_file
FROM (
  SELECT *, sum(CASE WHEN rk = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY site_id, time) AS n_top
  FROM (SELECT *, rank() OVER (PARTITION BY site_id, time ORDER BY source_file DESC) AS rk
        FROM (SELECT site_id,
    CASE WHEN regexp_full_match(trim(time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(trim(time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS time,
    CASE WHEN regexp_full_match(trim(actual_demand), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(actual_demand) AS DOUBLE) END AS actual_demand, CASE WHEN regexp_full_match(trim(interconnection), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(interconnection) AS DOUBLE) END AS interconnection, CASE WHEN regexp_full_match(trim(solar), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(solar) AS DOUBLE) END AS solar, CASE WHEN regexp_full_match(trim(wind), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wind) AS DOUBLE) END AS wind, CASE WHEN regexp_full_match(trim(co2emission), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(co2emission) AS DOUBLE) END AS co2emission, CASE WHEN regexp_full_match(trim(renewable_contribution), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(renewable_contribution) AS DOUBLE) END AS renewable_contribution, CASE WHEN regexp_full_match(trim(renewable_percentage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(renewable_percentage) AS DOUBLE) END AS renewable_percentage,
    interconnection_status, source_file
  FROM (SELECT DISTINCT * FROM legacy_emissions) raw) t WHERE time IS NOT NULL) r
) w
WHERE rk = 1 AND n_top = 1),
r AS (SELECT * FROM (WITH parsed AS (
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
gate AS (
  SELECT site_id, day FROM grid_readings GROUP BY site_id, day
  HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('generation', 'demand', 'interconnection', 'co2')) = 4
),
valid AS (
  SELECT p.* FROM parsed p JOIN gate USING (site_id, day)
  WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
wide AS (
  SELECT site_id, day, t AS time,
    arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
    arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection,
    arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
    arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
    arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'CO2_EMISSIONS') AS co2emission
  FROM valid GROUP BY site_id, day, t
),
filled AS (
  SELECT site_id, day, time,
    CASE WHEN count(actual_demand) OVER w = 0 THEN 0.0 ELSE actual_demand END AS actual_demand,
    CASE WHEN count(interconnection) OVER w = 0 THEN 0.0 ELSE interconnection END AS interconnection,
    CASE WHEN count(solar) OVER w = 0 THEN 0.0 ELSE solar END AS solar,
    CASE WHEN count(wind) OVER w = 0 THEN 0.0 ELSE wind END AS wind,
    CASE WHEN count(co2emission) OVER w = 0 THEN 0.0 ELSE co2emission END AS co2emission
  FROM wide WINDOW w AS (PARTITION BY site_id, day)
),
features AS (
  SELECT *, wind + solar AS renewable_contribution,
    CASE WHEN actual_demand = 0 THEN NULL ELSE (wind + solar) / actual_demand * 100.0 END AS pct,
    CASE WHEN interconnection IS NULL THEN 'Unknown' WHEN interconnection > 0 THEN 'Import'
         WHEN interconnection < 0 THEN 'Export' ELSE 'Neutral' END AS interconnection_status
  FROM filled
)
SELECT site_id, day, time,
  coalesce(actual_demand, 0.0) AS actual_demand,
  coalesce(interconnection, 0.0) AS interconnection,
  coalesce(solar, 0.0) AS solar,
  coalesce(wind, 0.0) AS wind,
  coalesce(co2emission, 0.0) AS co2emission,
  coalesce(renewable_contribution, 0.0) AS renewable_contribution,
  coalesce(CASE WHEN pct > 100.0 THEN 100.0 ELSE pct END, 0.0) AS renewable_percentage,
  interconnection_status
FROM features) e WHERE CAST(time AS DATE) = day),
j AS (
  SELECT coalesce(l.site_id, r.site_id) AS site_id, CAST(coalesce(l.time, r.time) AS DATE) AS day,
    l.site_id IS NOT NULL AS in_l, r.site_id IS NOT NULL AS in_r,
    l.site_id IS NOT NULL AND r.site_id IS NOT NULL AND (l.actual_demand IS DISTINCT FROM r.actual_demand OR l.interconnection IS DISTINCT FROM r.interconnection OR l.solar IS DISTINCT FROM r.solar OR l.wind IS DISTINCT FROM r.wind OR l.co2emission IS DISTINCT FROM r.co2emission) AS d
  FROM l FULL OUTER JOIN r ON l.site_id = r.site_id AND l.time = r.time)
SELECT site_id, day, count(*) FILTER (WHERE in_l) AS n_legacy, count(*) FILTER (WHERE in_r) AS n_rebuilt,
  count(*) FILTER (WHERE in_l AND in_r) AS n_both, count(*) FILTER (WHERE d) AS n_diff
FROM j GROUP BY site_id, day
HAVING count(*) FILTER (WHERE in_l) > 0 AND count(*) FILTER (WHERE in_r) > 0
