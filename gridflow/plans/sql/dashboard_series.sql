-- Chart arrays per site-day with the latest score before filling.
SELECT site_id, day,
  list(strftime(time, '%H:%M') ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS time,
  list(coalesce(wind, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS wind,
  list(coalesce(solar, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS solar,
  list(coalesce(co2emission, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS co2,
  list(coalesce(renewable_percentage, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS renewable,
  list(coalesce(interconnection, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS interconnection,
  list(coalesce(sustainability, 0.0) ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST) AS sustainability,
  coalesce(list_filter(list(sustainability ORDER BY time, source_file, sustainability NULLS FIRST, wind NULLS FIRST, solar NULLS FIRST, co2emission NULLS FIRST, renewable_percentage NULLS FIRST, interconnection NULLS FIRST), lambda v: v IS NOT NULL)[-1], 0.0) AS latest_sustainability
FROM (SELECT site_id, time, day, source_file, wind, solar, actual_demand, interconnection, co2emission,
  renewable_percentage, import_pct, co2_norm, sustainability_raw,
  CASE WHEN mx IS NULL THEN NULL WHEN mx = mn THEN 50.0 ELSE (sustainability_raw - mn) / (mx - mn) * 100.0 END
    AS sustainability
FROM (
  SELECT *, min(sustainability_raw) OVER (PARTITION BY site_id) AS mn,
            max(sustainability_raw) OVER (PARTITION BY site_id) AS mx
  FROM (
    SELECT *, 0.6 * renewable_percentage - 0.2 * import_pct - 0.2 * (co2_norm * 100.0) AS sustainability_raw
    FROM (
      SELECT *, CASE WHEN co2_max = 0 THEN 0.0 ELSE co2emission / co2_max END AS co2_norm
      FROM (
        SELECT *, CAST(time AS DATE) AS day,
          CASE WHEN actual_demand = 0 THEN NULL ELSE interconnection / actual_demand * 100.0 END AS import_pct,
          max(co2emission) OVER (PARTITION BY site_id) AS co2_max
        FROM (SELECT site_id,
    CASE WHEN regexp_full_match(trim(time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(trim(time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS time,
    CASE WHEN regexp_full_match(trim(actual_demand), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(actual_demand) AS DOUBLE) END AS actual_demand, CASE WHEN regexp_full_match(trim(interconnection), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(interconnection) AS DOUBLE) END AS interconnection, CASE WHEN regexp_full_match(trim(solar), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(solar) AS DOUBLE) END AS solar, CASE WHEN regexp_full_match(trim(wind), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(wind) AS DOUBLE) END AS wind, CASE WHEN regexp_full_match(trim(co2emission), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(co2emission) AS DOUBLE) END AS co2emission, CASE WHEN regexp_full_match(trim(renewable_contribution), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(renewable_contribution) AS DOUBLE) END AS renewable_contribution, CASE WHEN regexp_full_match(trim(renewable_percentage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(renewable_percentage) AS DOUBLE) END AS renewable_percentage,
    interconnection_status, source_file
  FROM (SELECT DISTINCT * FROM legacy_emissions) raw) t WHERE time IS NOT NULL) a) b) c) d) s GROUP BY site_id, day
