-- Point forecasts paired with the actual values of the held-out days.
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
),
tests AS (SELECT DISTINCT ON (item_id) item_id, CAST(start AS DATE) AS start, target, len(target) AS n FROM series_archive WHERE split = 'test'),
aligned AS (
  SELECT b.run_id, b.item_id, b.step, b.date, b.median AS forecast,
         CASE WHEN isnan(t.target[datediff('day', t.start, b.date) + 1]) THEN NULL
              ELSE CAST(t.target[datediff('day', t.start, b.date) + 1] AS DOUBLE) END AS actual
  FROM band b JOIN tests t USING (item_id)
  WHERE datediff('day', t.start, b.date) BETWEEN t.n - 30 AND t.n - 1 AND datediff('day', t.start, b.date) >= 0
)
SELECT run_id, item_id, step, date, forecast, actual FROM aligned
