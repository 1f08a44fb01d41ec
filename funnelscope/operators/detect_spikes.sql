-- Week-over-week moves above 35% relative on the pipeline's dense grid.
WITH cells AS (
  SELECT cohort_week AS week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM onboarding_merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells), chans AS (SELECT DISTINCT channel FROM cells),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL ELSE x.activated / x.merchants * 100 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
),
moves AS (
  SELECT channel, week, lag(rate) OVER (PARTITION BY channel ORDER BY week) AS prev, rate AS cur FROM grid
)
SELECT channel, week, round_even(prev * 10, 0) / 10 AS from_rate, round_even(cur * 10, 0) / 10 AS to_rate,
       CASE WHEN cur < prev THEN 'drop' ELSE 'rise' END AS direction
FROM moves
WHERE prev IS NOT NULL AND cur IS NOT NULL AND prev > 0 AND abs(cur - prev) / prev > 0.35
