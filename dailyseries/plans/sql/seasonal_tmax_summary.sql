-- Each station's gap-free daily maximum temperature averaged by year and season.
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
g1pos AS (SELECT *, row_number() OVER (PARTITION BY station, m ORDER BY date) AS pos FROM g0),
g1nb AS (
  SELECT *,
         last_value(CASE WHEN tmax_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_pp,
         last_value(tmax_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_pv,
         first_value(CASE WHEN tmax_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmax_np,
         first_value(tmax_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmax_nv
  FROM g1pos
),
g1 AS (
  SELECT station, date, m, observed, tmax_o,
         CASE WHEN tmax_o IS NOT NULL THEN tmax_o
              WHEN tmax_pp IS NULL OR pos - tmax_pp > 7 THEN NULL
              WHEN tmax_np IS NULL THEN tmax_pv
              ELSE (tmax_nv - tmax_pv) / (tmax_np - tmax_pp) * (pos - tmax_pp) + tmax_pv END AS tmax_1
  FROM g1nb
),
g2 AS (
  SELECT *,
         COALESCE(tmax_1, quantile_cont(tmax_o, 0.5) OVER (PARTITION BY station, m)) AS tmax_2
  FROM g1
),
g3 AS (
  SELECT *,
         COALESCE(tmax_2, quantile_cont(tmax_2, 0.5) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)) AS tmax_3
  FROM g2
),
g4 AS (
  SELECT *,
         last_value(tmax_3 IGNORE NULLS) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS tmax_4
  FROM g3
),
g5 AS (
  SELECT *,
         first_value(tmax_4 IGNORE NULLS) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN CURRENT ROW AND 60 FOLLOWING) AS tmax_5
  FROM g4
),
g6 AS (
  SELECT *,
         COALESCE(tmax_5, quantile_cont(tmax_o, 0.5) OVER (PARTITION BY station)) AS tmax_6
  FROM g5
)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST((month(date) % 12) // 3 + 1 AS INTEGER) AS season,
       avg(tmax_6) AS avg_tmax, CAST(count(*) AS BIGINT) AS n_days
FROM g6 GROUP BY station, year(date), (month(date) % 12) // 3 + 1
