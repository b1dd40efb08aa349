-- The 15-minute emissions table: gate on four feeds, first-wins pivot, all-day-absent
-- columns to 0, renewable contribution and capped percentage, flow status, then zero fill.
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
FROM features
