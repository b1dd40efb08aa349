-- Feeds present per site-day and whether the emissions and basic builds can use it.
WITH f AS (
  SELECT site_id, day,
    bool_or(feed = 'co2') AS c, bool_or(feed = 'demand') AS d,
    bool_or(feed = 'generation') AS g, bool_or(feed = 'interconnection') AS i
  FROM grid_readings GROUP BY site_id, day
)
SELECT site_id, day,
  CAST(c::int + d::int + g::int + i::int AS INTEGER) AS n_feeds,
  c AND d AND g AND i AS complete_emissions,
  d AND g AND i AS complete_basic,
  list_filter(['co2', 'demand', 'generation', 'interconnection'],
              lambda x: (x = 'co2' AND NOT c) OR (x = 'demand' AND NOT d)
                OR (x = 'generation' AND NOT g) OR (x = 'interconnection' AND NOT i)) AS missing_feeds
FROM f
