-- Days on which a station's known position or elevation differs from its last known value.
WITH dated AS (
  SELECT station, source_file, line_no, latitude, longitude, elevation,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date
  FROM observations
),
days AS (
  SELECT station, date, CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
         CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude, CASE WHEN NOT isnan(elevation) THEN elevation END AS elevation
  FROM dated WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY source_file, line_no) = 1
),
before AS (
  SELECT *, last_value(latitude IGNORE NULLS) OVER w AS old_latitude, last_value(longitude IGNORE NULLS) OVER w AS old_longitude,
         last_value(elevation IGNORE NULLS) OVER w AS old_elevation
  FROM days WINDOW w AS (PARTITION BY station ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT station, date, old_latitude, old_longitude, old_elevation, coalesce(latitude, old_latitude) AS latitude,
       coalesce(longitude, old_longitude) AS longitude, coalesce(elevation, old_elevation) AS elevation
FROM before WHERE latitude <> old_latitude OR longitude <> old_longitude OR elevation <> old_elevation
