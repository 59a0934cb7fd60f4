-- Every station as kept, with its grid day count, or rejected with a reason.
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
stations AS (SELECT DISTINCT station FROM observations),
t AS (
  SELECT station, count(*) AS n, min(date) AS d0, max(date) AS d1
  FROM typed WHERE date IS NOT NULL AND tmax IS NOT NULL GROUP BY station
)
SELECT s.station,
       CASE WHEN coalesce(t.n, 0) >= 365 THEN 'kept' ELSE 'rejected' END AS status,
       CASE WHEN coalesce(t.n, 0) >= 365 THEN NULL WHEN coalesce(t.n, 0) = 0 THEN 'no_target_rows' ELSE 'short_history' END AS reason,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_target_rows,
       CAST(CASE WHEN coalesce(t.n, 0) >= 365 THEN datediff('day', t.d0, t.d1) + 1 END AS BIGINT) AS n_days
FROM stations s LEFT JOIN t USING (station)
