-- Runs of at least four exactly-zero CO2 rows in migrated legacy site-days.
SELECT site_id, day, min(time) AS start_time, max(time) AS end_time, count(*) AS n_rows
FROM (
  SELECT site_id, day, time, coalesce(co2emission = 0, false) AS z,
    sum(CASE WHEN coalesce(co2emission = 0, false) THEN 0 ELSE 1 END)
      OVER (PARTITION BY site_id, day ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT site_id, CAST(time AS DATE) AS day, time, actual_demand, interconnection, solar, wind, co2emission,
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
WHERE rk = 1 AND n_top = 1) m) r
WHERE z GROUP BY site_id, day, run HAVING count(*) >= 4
