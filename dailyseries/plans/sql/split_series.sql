-- Nested train, validation and test spans of every kept station.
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
spans AS (SELECT station, min(date) AS d0, max(date) AS d1, datediff('day', min(date), max(date)) + 1 AS n FROM kept GROUP BY station),
lens AS (
  SELECT station, 'train' AS split, d0, n - 60 AS k FROM spans WHERE n > 60 UNION ALL
  SELECT station, 'validation', d0, n - 30 FROM spans WHERE n > 60 UNION ALL
  SELECT station, 'test', d0, n FROM spans WHERE n > 60
)
SELECT station, split, d0 AS first_date, CAST(d0 + CAST(k - 1 AS INTEGER) AS DATE) AS last_date, CAST(k AS BIGINT) AS n_days FROM lens
