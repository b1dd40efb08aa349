-- Planned requests without a usable response, with their attempts so far.
SELECT p.site_id, p.day, p.feed, CAST(coalesce(a.n, 0) AS INTEGER) AS n_attempts, a.last_outcome
FROM (SELECT s.site_id, upper(trim(s.zone_code)) AS zone_code, d.day, f.feed
FROM grid_sites s
CROSS JOIN (SELECT min(day) AS lo, max(day) AS hi FROM feed_payloads) r
CROSS JOIN LATERAL (
  SELECT CAST(unnest(generate_series(greatest(r.lo, s.commissioned),
                                     CASE WHEN s.retired IS NULL THEN r.hi ELSE least(r.hi, s.retired) END,
                                     INTERVAL 1 DAY)) AS DATE) AS day) d
CROSS JOIN (SELECT unnest(['co2', 'demand', 'generation', 'interconnection']) AS feed) f) p LEFT JOIN (
  SELECT site_id, day, feed, count(*) AS n, bool_or(outcome = 'ok') AS satisfied,
    arg_max(outcome, (fetched_at, payload_id)) AS last_outcome
  FROM (SELECT payload_id, site_id, day, feed, fetched_at,
  CASE WHEN status IS NULL THEN 'timeout'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(body, '$.Rows') IS DISTINCT FROM 'ARRAY' THEN 'no_rows'
         WHEN json_array_length(body, '$.Rows') = 0 THEN 'empty_rows'
         WHEN NOT list_bool_or(list_transform(CAST(json_extract(body, '$.Rows[*]') AS JSON[]),
                                              lambda e: json_exists(e, '$.EffectiveTime'))) THEN 'no_effective_time'
         ELSE 'ok' END AS outcome,
  CAST(CASE WHEN json_valid(body) AND json_type(body, '$.Rows') = 'ARRAY' THEN json_array_length(body, '$.Rows') ELSE 0 END AS INTEGER) AS n_elements
FROM feed_payloads) o GROUP BY site_id, day, feed) a
  ON a.site_id = p.site_id AND a.day = p.day AND a.feed = p.feed
WHERE NOT coalesce(a.satisfied, false)
