-- One row per kept station and day, the first in source order.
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
target AS (SELECT * FROM valid WHERE tmax IS NOT NULL),
kept AS (SELECT * FROM target WHERE station IN (SELECT station FROM target GROUP BY station HAVING count(*) >= 365)),
days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY source_file, line_no) AS rn FROM kept
  ) WHERE rn = 1
)
SELECT station, date, prcp, tmax, tmin, tavg, source_file, line_no FROM days
