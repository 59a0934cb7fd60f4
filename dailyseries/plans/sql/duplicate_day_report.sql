-- Station-days delivered more than once, with the kept copy.
WITH typed AS (
  SELECT source_file, line_no, station,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         name, latitude, longitude, elevation,
         CASE WHEN regexp_full_match(trim(prcp), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(prcp) AS DOUBLE) END AS prcp,
         (CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tmax) AS DOUBLE) END) / 10.0 AS tmax,
         (CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tmin) AS DOUBLE) END) / 10.0 AS tmin,
         (CASE WHEN regexp_full_match(trim(tavg), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tavg) AS DOUBLE) END) / 10.0 AS tavg
  FROM observations
),
valid AS (SELECT * FROM typed WHERE date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY source_file, line_no) AS rn FROM valid),
versions AS (
  SELECT station, date, count(*) AS n_versions FROM (
    SELECT DISTINCT station, date, prcp, tmax, tmin, tavg FROM valid
  ) GROUP BY station, date
)
SELECT r.station, r.date, CAST(count(*) AS BIGINT) AS n_rows, CAST(max(v.n_versions) AS BIGINT) AS n_versions,
       max(CASE WHEN r.rn = 1 THEN r.source_file END) AS kept_file,
       CAST(max(CASE WHEN r.rn = 1 THEN r.line_no END) AS BIGINT) AS kept_line,
       max(CASE WHEN r.rn = 1 THEN r.tmax END) AS kept_tmax,
       min(r.tmax) AS min_tmax, max(r.tmax) AS max_tmax
FROM ranked r JOIN versions v USING (station, date)
GROUP BY r.station, r.date HAVING count(*) >= 2
