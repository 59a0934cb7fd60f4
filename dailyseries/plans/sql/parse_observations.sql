-- Typed observation rows with a valid date, measures in source units.
WITH typed AS (
  SELECT source_file, line_no, station,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         name, latitude, longitude, elevation,
         CASE WHEN regexp_full_match(trim(prcp), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(prcp) AS DOUBLE) END AS prcp,
         (CASE WHEN regexp_full_match(trim(tmax), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tmax) AS DOUBLE) END) AS tmax,
         (CASE WHEN regexp_full_match(trim(tmin), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tmin) AS DOUBLE) END) AS tmin,
         (CASE WHEN regexp_full_match(trim(tavg), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(tavg) AS DOUBLE) END) AS tavg
  FROM observations
)
SELECT source_file, line_no, station, date, prcp, tmax, tmin, tavg FROM typed WHERE date IS NOT NULL
