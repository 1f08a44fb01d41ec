-- Dashboard evidence tier per channel from sample size, weeks present and population CV.
WITH dm AS (
  SELECT channel, activated,
         CASE WHEN try_cast(trim(cohort_week) AS DATE) IS NOT NULL
              THEN strftime(date_trunc('week', CAST(trim(cohort_week) AS DATE)), '%Y-%m-%d')
              ELSE trim(cohort_week) END AS week
  FROM onboarding_merchants
), dcells AS (
  SELECT week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM dm WHERE week IS NOT NULL GROUP BY ALL
), dweeks AS (SELECT DISTINCT week FROM dcells),
dchans AS (SELECT DISTINCT channel FROM onboarding_merchants),
dgrid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL
              ELSE floor(x.activated / x.merchants * 1000 + 0.5) / 10 END AS rate
  FROM dweeks w CROSS JOIN dchans c LEFT JOIN dcells x ON x.week = w.week AND x.channel = c.channel
), dvs AS (
  SELECT channel, avg(rate) AS mean, stddev_pop(rate) AS sd FROM dgrid GROUP BY channel
), dtier AS (
  SELECT s.channel, s.n,
         CASE WHEN coalesce(dvs.mean, 0) = 0 THEN 1.0 ELSE dvs.sd / dvs.mean END AS cv
  FROM (SELECT channel, count(*) AS n FROM onboarding_merchants GROUP BY channel) s LEFT JOIN dvs USING (channel)
), dtiers AS (
  SELECT channel, n, cv,
         CASE WHEN n < 50 THEN 'needs_validation'
              WHEN NOT (SELECT coalesce(bool_or(cohort_week IS NOT NULL), false) FROM onboarding_merchants) THEN 'hypothesis'
              WHEN cv > 0.25 THEN 'hypothesis' ELSE 'observed' END AS evidence_tier
  FROM dtier
), dmoves AS (
  SELECT channel, week, lag(rate) OVER (PARTITION BY channel ORDER BY week) AS prev, rate AS cur FROM dgrid
), dspikes AS (
  SELECT channel, week, prev AS from_rate, cur AS to_rate,
         CASE WHEN cur < prev THEN 'drop' ELSE 'rise' END AS direction
  FROM dmoves WHERE prev IS NOT NULL AND cur IS NOT NULL AND prev > 0 AND abs(cur - prev) / prev > 0.35
)
SELECT channel, CAST(n AS BIGINT) AS n, cv, evidence_tier FROM dtiers
