-- Every grid day with the name and position of the station's earliest row.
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
),
spans AS (SELECT station, min(date) AS d0, max(date) AS d1 FROM days GROUP BY station),
grid AS (
  SELECT s.station, CAST(g.d AS DATE) AS date
  FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.d0 AS TIMESTAMP), CAST(s.d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
),
g0 AS (
  SELECT grid.station, grid.date, CAST(month(grid.date) AS INTEGER) AS m,
         days.prcp AS prcp_o, days.tmax AS tmax_o, days.tmin AS tmin_o, days.tavg AS tavg_o,
         days.station IS NOT NULL AS observed
  FROM grid LEFT JOIN days USING (station, date)
),
firsts AS (
  SELECT station, name, latitude, longitude, elevation FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY date, source_file, line_no) AS rn FROM kept
  ) WHERE rn = 1
)
SELECT g0.station, g0.date, firsts.name, firsts.latitude, firsts.longitude, firsts.elevation
FROM g0 JOIN firsts USING (station)
