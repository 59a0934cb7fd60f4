-- Log-scaled age of each position.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive),
long AS (
  SELECT split, item_id, CAST(i - 1 AS INTEGER) AS pos, CAST(CAST(start AS DATE) + CAST(i - 1 AS INTEGER) AS DATE) AS date,
         CASE WHEN isnan(target[i]) THEN NULL ELSE CAST(target[i] AS DOUBLE) END AS value
  FROM recs, LATERAL (SELECT unnest(range(1, len(target) + 1)) AS i)
),
tl AS (SELECT item_id, pos, date, value FROM long WHERE split = 'train')
SELECT item_id, pos, log10(2.0 + pos) AS age FROM tl
