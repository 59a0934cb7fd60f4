-- One hold-out origin per test series.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive)
SELECT item_id, CAST(len(target) - 30 AS INTEGER) AS origin, CAST(CAST(start AS DATE) + CAST(len(target) - 30 AS INTEGER) AS DATE) AS forecast_start FROM recs WHERE split = 'test' AND len(target) >= 30
