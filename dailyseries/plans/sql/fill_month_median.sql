-- Grid values after the calendar-month median fill.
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
         last_value(CASE WHEN prcp_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prcp_pp,
         last_value(prcp_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prcp_pv,
         first_value(CASE WHEN prcp_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS prcp_np,
         first_value(prcp_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS prcp_nv,
         last_value(CASE WHEN tmax_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_pp,
         last_value(tmax_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmax_pv,
         first_value(CASE WHEN tmax_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmax_np,
         first_value(tmax_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmax_nv,
         last_value(CASE WHEN tmin_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmin_pp,
         last_value(tmin_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tmin_pv,
         first_value(CASE WHEN tmin_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmin_np,
         first_value(tmin_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tmin_nv,
         last_value(CASE WHEN tavg_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tavg_pp,
         last_value(tavg_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tavg_pv,
         first_value(CASE WHEN tavg_o IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tavg_np,
         first_value(tavg_o IGNORE NULLS) OVER (PARTITION BY station, m ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tavg_nv
  FROM g1pos
),
g1 AS (
  SELECT station, date, m, observed, prcp_o, tmax_o, tmin_o, tavg_o,
         CASE WHEN prcp_o IS NOT NULL THEN prcp_o
              WHEN prcp_pp IS NULL OR pos - prcp_pp > 7 THEN NULL
              WHEN prcp_np IS NULL THEN prcp_pv
              ELSE (prcp_nv - prcp_pv) / (prcp_np - prcp_pp) * (pos - prcp_pp) + prcp_pv END AS prcp_1,
         CASE WHEN tmax_o IS NOT NULL THEN tmax_o
              WHEN tmax_pp IS NULL OR pos - tmax_pp > 7 THEN NULL
              WHEN tmax_np IS NULL THEN tmax_pv
              ELSE (tmax_nv - tmax_pv) / (tmax_np - tmax_pp) * (pos - tmax_pp) + tmax_pv END AS tmax_1,
         CASE WHEN tmin_o IS NOT NULL THEN tmin_o
              WHEN tmin_pp IS NULL OR pos - tmin_pp > 7 THEN NULL
              WHEN tmin_np IS NULL THEN tmin_pv
              ELSE (tmin_nv - tmin_pv) / (tmin_np - tmin_pp) * (pos - tmin_pp) + tmin_pv END AS tmin_1,
         CASE WHEN tavg_o IS NOT NULL THEN tavg_o
              WHEN tavg_pp IS NULL OR pos - tavg_pp > 7 THEN NULL
              WHEN tavg_np IS NULL THEN tavg_pv
              ELSE (tavg_nv - tavg_pv) / (tavg_np - tavg_pp) * (pos - tavg_pp) + tavg_pv END AS tavg_1
  FROM g1nb
),
g2 AS (
  SELECT *,
         COALESCE(prcp_1, quantile_cont(prcp_o, 0.5) OVER (PARTITION BY station, m)) AS prcp_2,
         COALESCE(tmax_1, quantile_cont(tmax_o, 0.5) OVER (PARTITION BY station, m)) AS tmax_2,
         COALESCE(tmin_1, quantile_cont(tmin_o, 0.5) OVER (PARTITION BY station, m)) AS tmin_2,
         COALESCE(tavg_1, quantile_cont(tavg_o, 0.5) OVER (PARTITION BY station, m)) AS tavg_2
  FROM g1
)
SELECT station, date, prcp_2 AS prcp, tmax_2 AS tmax, tmin_2 AS tmin, tavg_2 AS tavg FROM g2
