-- Wide rows per site, requested day and time; the first non-missing reading of a field wins.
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
valid AS (
  SELECT * FROM parsed WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
)
SELECT site_id, day, t AS time,
  arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'SYSTEM_DEMAND') AS actual_demand,
  arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'INTER_NET_ROI') AS interconnection,
  arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'SOLAR_ACTUAL') AS solar,
  arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'WIND_ACTUAL') AS wind,
  arg_min(value, (seq, reading_id)) FILTER (WHERE field_name = 'CO2_EMISSIONS') AS co2emission
FROM valid
GROUP BY site_id, day, t
