-- Per site, day and feed: attempts, the latest usable one and the last outcome.
SELECT site_id, day, feed, CAST(count(*) AS INTEGER) AS n_attempts,
  arg_max(payload_id, (fetched_at, payload_id)) FILTER (WHERE outcome = 'ok') AS chosen_payload_id,
  arg_max(fetched_at, (fetched_at, payload_id)) FILTER (WHERE outcome = 'ok') AS chosen_fetched_at,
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
FROM feed_payloads) o GROUP BY site_id, day, feed
