-- Mean scores of each run and of the last observed value repeated, on the same steps.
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
),
hist AS (
  SELECT item_id, CAST(target[i] AS DOUBLE) AS a, CAST(target[i - 1] AS DOUBLE) AS b
  FROM tests, LATERAL (SELECT unnest(range(2, n - 30 + 1)) AS i)
),
naive AS (
  SELECT item_id, avg(abs(a - b)) AS naive FROM hist
  WHERE a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b) GROUP BY item_id
),
last_known AS (
  SELECT item_id, arg_max(CAST(v AS DOUBLE), i) AS last_value
  FROM (SELECT item_id, unnest(range(1, n - 30 + 1)) AS i, unnest(target[1:n - 30]) AS v FROM tests)
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY item_id
),
steps AS (
  SELECT a.*, p.last_value, a.forecast IS NOT NULL AND a.actual IS NOT NULL AS both_known
  FROM aligned a LEFT JOIN last_known p USING (item_id)
),
items AS (
  SELECT run_id, item_id,
         avg(CASE WHEN both_known THEN abs(forecast - actual) END) / greatest(any_value(naive), 2.220446049250313e-16) AS mase,
         avg(CASE WHEN both_known THEN abs(last_value - actual) END) / greatest(any_value(naive), 2.220446049250313e-16) AS p_mase,
         avg(CASE WHEN both_known THEN 2.0 * abs(forecast - actual) / (greatest(abs(actual), 2.220446049250313e-16) + greatest(abs(forecast), 2.220446049250313e-16)) END) AS smape,
         avg(CASE WHEN both_known THEN 2.0 * abs(last_value - actual) / (greatest(abs(actual), 2.220446049250313e-16) + greatest(abs(last_value), 2.220446049250313e-16)) END) AS p_smape,
         count(naive) > 0 AS has_naive
  FROM steps LEFT JOIN naive USING (item_id) GROUP BY run_id, item_id
),
counted AS (SELECT *, has_naive AND mase IS NOT NULL AS counts FROM items)
SELECT run_id, count(*) FILTER (WHERE counts) AS n_items,
       avg(mase) FILTER (WHERE counts) AS mean_mase, avg(smape) FILTER (WHERE counts) AS mean_smape,
       avg(p_mase) FILTER (WHERE counts) AS persistence_mase, avg(p_smape) FILTER (WHERE counts) AS persistence_smape,
       avg(CASE WHEN mase < p_mase THEN 1.0 ELSE 0.0 END) FILTER (WHERE counts) AS win_share
FROM counted GROUP BY run_id
