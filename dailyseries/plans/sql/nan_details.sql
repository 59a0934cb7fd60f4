-- Per series with missing targets: count, length and percentage missing.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive)
SELECT split, item_id, CAST(len(list_filter(target, lambda x: x IS NULL OR isnan(x))) AS BIGINT) AS nan_count, CAST(len(target) AS BIGINT) AS total_length, 100.0 * len(list_filter(target, lambda x: x IS NULL OR isnan(x))) / len(target) AS nan_pct FROM recs WHERE len(list_filter(target, lambda x: x IS NULL OR isnan(x))) > 0
