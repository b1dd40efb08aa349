-- Daily energy in MWh and CO2 in tonnes per site, from the emissions rows.
SELECT site_id, day, n_intervals, wind_mwh, solar_mwh, demand_mwh, import_mwh, export_mwh, co2_tonnes,
  CASE WHEN green_of = 0 THEN NULL ELSE green / green_of END AS renewable_share,
  CASE WHEN emitted_of = 0 THEN NULL ELSE emitted / emitted_of END AS co2_intensity
FROM (
  SELECT site_id, day, count(*) AS n_intervals,
    sum(wind) * 0.25 AS wind_mwh, sum(solar) * 0.25 AS solar_mwh, sum(actual_demand) * 0.25 AS demand_mwh,
    sum(CASE WHEN interconnection > 0 THEN interconnection ELSE 0.0 END) * 0.25 AS import_mwh,
    sum(CASE WHEN interconnection < 0 THEN -interconnection ELSE 0.0 END) * 0.25 AS export_mwh,
    sum(co2emission) * 0.25 AS co2_tonnes,
    sum(CASE WHEN actual_demand IS NOT NULL THEN wind + solar END) AS green, sum(CASE WHEN wind + solar IS NOT NULL THEN actual_demand END) AS green_of,
    sum(CASE WHEN actual_demand IS NOT NULL THEN co2emission END) AS emitted, sum(CASE WHEN co2emission IS NOT NULL THEN actual_demand END) AS emitted_of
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
)
SELECT * FROM filled WHERE CAST(time AS DATE) = day) e GROUP BY site_id, day) s
