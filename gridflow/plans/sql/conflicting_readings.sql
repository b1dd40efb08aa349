-- Times at which one field was reported more than once in a site-day.
SELECT site_id, day, t AS time, field_name, count(*) AS n_readings, count(DISTINCT value) AS n_values,
  arg_min(value, (seq, reading_id)) AS first_value, arg_max(value, (seq, reading_id)) AS last_value,
  min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, CASE
      WHEN regexp_full_match(trim(effective_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(trim(effective_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(effective_time), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(substr(trim(effective_time), 8, 4) || '-'
          || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     lower(substr(trim(effective_time), 4, 3))) AS VARCHAR), 2, '0')
          || '-' || substr(trim(effective_time), 1, 2) || ' ' || substr(trim(effective_time), 13, 8),
          '%Y-%m-%d %H:%M:%S')
    END AS t
  FROM (SELECT DISTINCT * FROM grid_readings) ) p WHERE t IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY site_id, day, t, field_name HAVING count(*) >= 2
