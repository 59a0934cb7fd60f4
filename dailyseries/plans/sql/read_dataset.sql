-- Stored records of all splits, identical repeats collapsed.
WITH recs AS (SELECT DISTINCT ON (split, item_id) * FROM series_archive)
SELECT split, start, target, feat_static_cat, feat_static_real, item_id FROM recs
