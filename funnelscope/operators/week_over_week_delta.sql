-- Change of the mean channel rate (empty cells as 0) between the two latest Monday weeks.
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
per_week AS (SELECT week, avg(coalesce(rate, 0.0)) AS a FROM grid GROUP BY week),
ranked AS (SELECT week, a, row_number() OVER (ORDER BY week DESC) AS rk FROM per_week),
one AS (SELECT 1 AS k)
SELECT l.week AS last_week, p.week AS previous_week, l.a - p.a AS delta_points
FROM one LEFT JOIN ranked l ON l.rk = 1 LEFT JOIN ranked p ON p.rk = 2
