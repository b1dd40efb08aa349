-- Cells per numeric legacy column that are not numbers or need trimming.
SELECT 'actual_demand' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(actual_demand), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(actual_demand), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(actual_demand) <> actual_demand) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'interconnection' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(interconnection), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(interconnection), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(interconnection) <> interconnection) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'solar' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(solar), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(solar), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(solar) <> solar) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'wind' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(wind), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(wind), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(wind) <> wind) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'co2emission' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(co2emission), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(co2emission), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(co2emission) <> co2emission) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'renewable_contribution' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(renewable_contribution), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(renewable_contribution), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(renewable_contribution) <> renewable_contribution) AS n_padded
FROM legacy_emissions
UNION ALL
SELECT 'renewable_percentage' AS column_name, count(*) AS n_cells,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(renewable_percentage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)) AS n_junk,
  count(*) FILTER (WHERE regexp_full_match(trim(renewable_percentage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND trim(renewable_percentage) <> renewable_percentage) AS n_padded
FROM legacy_emissions
