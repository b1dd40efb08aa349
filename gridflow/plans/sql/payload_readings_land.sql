-- Typed long readings of every usable landed response.
SELECT e.payload_id, e.seq, e.site_id, upper(trim(p.zone_code)) AS zone_code, e.day, e.feed, p.fetched_at,
  e.effective_time AS time_text,
  CASE
      WHEN regexp_full_match(trim(e.effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(e.effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(e.effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(e.effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(e.effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(e.effective_time), 1, 2) || ' ' || substr(trim(e.effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS time,
  e.field_name, e.value
FROM (SELECT payload_id, CAST(i AS BIGINT) AS seq, site_id, day, feed,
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
         ELSE 'ok' END AS outcome
FROM feed_payloads) o USING (payload_id) WHERE o.outcome = 'ok') s) a) b) e JOIN feed_payloads p USING (payload_id)
