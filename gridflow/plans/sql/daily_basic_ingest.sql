-- The 15-minute basic table: gate on three feeds, mean pivot, all-day-absent columns to 0,
-- renewable ratio, import dependency and the three labels; other gaps stay missing.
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
  WHERE feed IN ('generation', 'demand', 'interconnection')
),
gate AS (
  SELECT site_id, day FROM grid_readings GROUP BY site_id, day
  HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('generation', 'demand', 'interconnection')) = 3
),
valid AS (
  SELECT p.* FROM parsed p JOIN gate USING (site_id, day)
  WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
wide AS (
  SELECT site_id, day, t AS time,
    avg(value) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
    avg(value) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
    avg(value) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
    avg(value) FILTER (WHERE field_name = 'INTER_EWIC') AS inter_ewic,
    avg(value) FILTER (WHERE field_name = 'INTER_GRNLK') AS inter_grnlk,
    avg(value) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection
  FROM valid GROUP BY site_id, day, t
),
filled AS (
  SELECT site_id, day, time,
    CASE WHEN count(solar) OVER w = 0 THEN 0.0 ELSE solar END AS solar,
    CASE WHEN count(wind) OVER w = 0 THEN 0.0 ELSE wind END AS wind,
    CASE WHEN count(actual_demand) OVER w = 0 THEN 0.0 ELSE actual_demand END AS actual_demand,
    CASE WHEN count(inter_ewic) OVER w = 0 THEN 0.0 ELSE inter_ewic END AS inter_ewic,
    CASE WHEN count(inter_grnlk) OVER w = 0 THEN 0.0 ELSE inter_grnlk END AS inter_grnlk,
    CASE WHEN count(interconnection) OVER w = 0 THEN 0.0 ELSE interconnection END AS interconnection
  FROM wide WINDOW w AS (PARTITION BY site_id, day)
),
labelled AS (
  SELECT *,
    CAST(hour(time) AS INTEGER) AS hour,
    CASE WHEN actual_demand = 0 THEN NULL ELSE (wind + solar) / actual_demand END AS renewable_ratio,
    CASE WHEN actual_demand = 0 THEN NULL ELSE interconnection / actual_demand END AS import_dependency,
    CASE WHEN interconnection IS NULL THEN 'Unknown' WHEN interconnection > 0 THEN 'Import'
         WHEN interconnection < 0 THEN 'Export' ELSE 'Neutral' END AS interconnection_status
  FROM filled
),
energy AS (
  SELECT *,
    CASE WHEN renewable_ratio IS NULL THEN 'Unknown' WHEN renewable_ratio > 0.6 THEN 'High Renewable'
         WHEN renewable_ratio > 0.3 THEN 'Medium Renewable' ELSE 'Low Renewable' END AS energy_status
  FROM labelled
)
SELECT site_id, day, time, solar, wind, actual_demand, inter_ewic, inter_grnlk, interconnection,
  hour, renewable_ratio, energy_status, interconnection_status, import_dependency,
  CASE WHEN interconnection_status = 'Import' AND energy_status = 'Low Renewable' THEN 'High Carbon Risk'
       WHEN interconnection_status = 'Export' AND energy_status = 'High Renewable' THEN 'Green Export'
       ELSE 'Balanced' END AS sustainability_status
FROM energy
