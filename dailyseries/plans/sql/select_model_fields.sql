-- The fields a forecaster reads from the train records.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive)
SELECT item_id, CAST(start AS DATE) AS start, target AS "values", feat_static_cat AS static_categorical_features, feat_static_real AS static_real_features FROM recs WHERE split = 'train'
