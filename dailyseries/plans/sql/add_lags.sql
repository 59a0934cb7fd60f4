-- Lagged target values of each position, 0 before the series starts.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive),
long AS (
  SELECT split, item_id, CAST(i - 1 AS INTEGER) AS pos, CAST(CAST(start AS DATE) + CAST(i - 1 AS INTEGER) AS DATE) AS date,
         CASE WHEN isnan(target[i]) THEN NULL ELSE CAST(target[i] AS DOUBLE) END AS value
  FROM recs, LATERAL (SELECT unnest(range(1, len(target) + 1)) AS i)
),
tl AS (SELECT item_id, pos, date, value FROM long WHERE split = 'train'),
m AS (SELECT item_id, pos, coalesce(value, 0.0) AS v0 FROM tl)
SELECT item_id, pos, [lag(v0, 1, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 2, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 3, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 4, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 5, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 6, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 7, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 8, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 13, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 14, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 15, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 20, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 21, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 22, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 27, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 28, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 29, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 30, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 31, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 56, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 84, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 363, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 364, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 365, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 727, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 728, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 729, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 1091, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 1092, 0.0) OVER (PARTITION BY item_id ORDER BY pos), lag(v0, 1093, 0.0) OVER (PARTITION BY item_id ORDER BY pos)] AS lag_values FROM m
