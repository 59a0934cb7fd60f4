-- Per split: series, series with missing targets, total missing values.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive)
SELECT split, CAST(count(*) AS BIGINT) AS total_series, CAST(count(*) FILTER (WHERE len(list_filter(target, lambda x: x IS NULL OR isnan(x))) > 0) AS BIGINT) AS series_with_nans, CAST(coalesce(sum(len(list_filter(target, lambda x: x IS NULL OR isnan(x)))), 0) AS BIGINT) AS total_nans FROM recs GROUP BY split
