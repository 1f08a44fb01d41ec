-- Dashboard spikes with every usable note pinned to the same week text.
WITH m AS (
  SELECT channel, activated,
         CASE WHEN try_cast(trim(cohort_week) AS DATE) IS NOT NULL
              THEN strftime(date_trunc('week', CAST(trim(cohort_week) AS DATE)), '%Y-%m-%d')
              ELSE trim(cohort_week) END AS week
  FROM onboarding_merchants
), cells AS (
  SELECT week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM m WHERE week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells),
chans AS (SELECT DISTINCT channel FROM onboarding_merchants),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL
              ELSE floor(x.activated / x.merchants * 1000 + 0.5) / 10 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
),
moves AS (
  SELECT channel, week, lag(rate) OVER (PARTITION BY channel ORDER BY week) AS prev, rate AS cur FROM grid
), spikes AS (
  SELECT channel, week, prev AS from_rate, cur AS to_rate,
         CASE WHEN cur < prev THEN 'drop' ELSE 'rise' END AS direction
  FROM moves
  WHERE prev IS NOT NULL AND cur IS NOT NULL AND prev > 0 AND abs(cur - prev) / prev > 0.35
), notes AS (
  SELECT note_id, week, label FROM cohort_annotations
  WHERE week IS NOT NULL AND week <> '' AND label IS NOT NULL AND label <> ''
)
SELECT s.channel, s.week, s.from_rate, s.to_rate, s.direction, n.note_id, n.label
FROM spikes s LEFT JOIN notes n ON n.week = s.week
