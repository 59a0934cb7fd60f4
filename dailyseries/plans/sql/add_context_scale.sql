-- Mean absolute observed value over the preceding 60 positions.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive),
long AS (
  SELECT split, item_id, CAST(i - 1 AS INTEGER) AS pos, CAST(CAST(start AS DATE) + CAST(i - 1 AS INTEGER) AS DATE) AS date,
         CASE WHEN isnan(target[i]) THEN NULL ELSE CAST(target[i] AS DOUBLE) END AS value
  FROM recs, LATERAL (SELECT unnest(range(1, len(target) + 1)) AS i)
),
tl AS (SELECT item_id, pos, date, value FROM long WHERE split = 'train'),
m AS (SELECT item_id, pos, coalesce(value, 0.0) AS v0, CASE WHEN value IS NULL THEN 0.0 ELSE 1.0 END AS mask FROM tl),
s AS (
  SELECT item_id, pos,
         coalesce(sum(abs(v0) * mask) OVER (PARTITION BY item_id ORDER BY pos ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0.0) AS total,
         coalesce(sum(mask) OVER (PARTITION BY item_id ORDER BY pos ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0.0) AS weight
  FROM m
)
SELECT item_id, pos, greatest(total / greatest(weight, 1.0), 1e-10) AS scale FROM s
