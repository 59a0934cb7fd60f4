-- Mean plus and minus one population standard deviation per run, series and step.
WITH d AS (
  SELECT DISTINCT ON (run_id, item_id, sample_id, step) run_id, item_id, sample_id, step, date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM forecast_draws
),
st AS (
  SELECT run_id, item_id, step, max(date) AS date, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS l
  FROM d GROUP BY run_id, item_id, step
),
stats AS (
  SELECT run_id, item_id, step, date, len(l) AS k,
         CASE WHEN len(l) = 0 THEN NULL WHEN len(l) % 2 = 1 THEN l[(len(l) + 1) // 2]
              ELSE (l[len(l) // 2] + l[len(l) // 2 + 1]) / 2.0 END AS median,
         CASE WHEN len(l) > 0 THEN list_sum(l) / len(l) END AS mean, l
  FROM st
),
band AS (
  SELECT *, CASE WHEN k > 0 THEN sqrt(list_sum(list_transform(l, lambda x: (x - mean) * (x - mean))) / k) END AS std FROM stats
)
SELECT run_id, item_id, step, mean, std, mean - std AS lower, mean + std AS upper FROM band
