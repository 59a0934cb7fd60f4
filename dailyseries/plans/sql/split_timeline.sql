-- Start, end, length and first added day of every split of every series.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive),
lens AS (
  SELECT item_id, split, CAST(start AS DATE) AS start_date, len(target) AS n,
         max(CASE WHEN split = 'train' THEN len(target) END) OVER (PARTITION BY item_id) AS n_train,
         max(CASE WHEN split = 'validation' THEN len(target) END) OVER (PARTITION BY item_id) AS n_val
  FROM recs
),
based AS (
  SELECT *, CASE WHEN split = 'train' THEN 0 WHEN split = 'validation' THEN coalesce(n_train, 0) ELSE coalesce(n_val, n_train, 0) END AS base
  FROM lens
)
SELECT item_id, split, start_date,
       CASE WHEN n > 0 THEN CAST(start_date + CAST(n - 1 AS INTEGER) AS DATE) END AS end_date,
       CAST(n AS INTEGER) AS n_values,
       CASE WHEN n > base THEN CAST(start_date + CAST(base AS INTEGER) AS DATE) END AS added_from
FROM based
