-- Legacy site-days where some time was stored in more than one row.
WITH r AS (
  SELECT site_id, t, CAST(t AS DATE) AS day, source_file FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(replace(trim(time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t
    FROM legacy_emissions) x WHERE t IS NOT NULL),
per_time AS (SELECT site_id, day, t, count(*) AS copies FROM r GROUP BY site_id, day, t),
files AS (SELECT site_id, day, count(DISTINCT source_file) AS n_files FROM r GROUP BY site_id, day)
SELECT p.site_id, p.day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_times, max(copies) AS max_copies,
  any_value(f.n_files) AS n_files
FROM per_time p JOIN files f USING (site_id, day)
GROUP BY p.site_id, p.day HAVING max(copies) > 1
