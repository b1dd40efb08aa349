-- Elements of the Rows array of every usable response.
SELECT payload_id, CAST(i AS BIGINT) AS seq, site_id, day, feed,
  json_extract_string(rows[i + 1], '$.EffectiveTime') AS effective_time,
  json_extract_string(rows[i + 1], '$.FieldName') AS field_name,
  CASE WHEN json_type(rows[i + 1], '$.Value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract(rows[i + 1], '$.Value') AS DOUBLE) END AS value
FROM (
  SELECT *, unnest(range(len(rows))) AS i FROM (
    SELECT payload_id, site_id, day, feed, CAST(json_extract(body, '$.Rows[*]') AS JSON[]) AS rows
    FROM (SELECT p.* FROM feed_payloads p JOIN (SELECT payload_id, site_id, day, feed, fetched_at,
  CASE WHEN status IS NULL THEN 'timeout'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(body, '$.Rows') IS DISTINCT FROM 'ARRAY' THEN 'no_rows'
         WHEN json_array_length(body, '$.Rows') = 0 THEN 'empty_rows'
         WHEN NOT list_bool_or(list_transform(CAST(json_extract(body, '$.Rows[*]') AS JSON[]),
                                              lambda e: json_exists(e, '$.EffectiveTime'))) THEN 'no_effective_time'
         ELSE 'ok' END AS outcome,
  CAST(CASE WHEN json_valid(body) AND json_type(body, '$.Rows') = 'ARRAY' THEN json_array_length(body, '$.Rows') ELSE 0 END AS INTEGER) AS n_elements
FROM feed_payloads) o USING (payload_id) WHERE o.outcome = 'ok') s) a) b
