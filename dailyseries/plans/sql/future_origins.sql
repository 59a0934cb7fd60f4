-- Steps past each test series' end with their time features.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive),
f AS (
  SELECT item_id, CAST(s AS INTEGER) AS step, CAST(len(target) + s AS INTEGER) AS pos, CAST(CAST(start AS DATE) + CAST(len(target) + s AS INTEGER) AS DATE) AS date
  FROM recs, LATERAL (SELECT unnest(range(0, 30)) AS s) WHERE split = 'test' AND len(target) >= 1
)
SELECT item_id, step, pos, date, [CAST((isodow(date) - 1) / 6.0 - 0.5 AS FLOAT), CAST((day(date) - 1) / 30.0 - 0.5 AS FLOAT), CAST((dayofyear(date) - 1) / 365.0 - 0.5 AS FLOAT), CAST(log10(2.0 + pos) AS FLOAT)] AS time_features FROM f
