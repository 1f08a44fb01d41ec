-- Pipeline evidence tier per channel from sample size and sample CV of weekly rates.
WITH cells AS (
  SELECT cohort_week AS week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM onboarding_merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells), chans AS (SELECT DISTINCT channel FROM cells),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL ELSE x.activated / x.merchants * 100 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
), vs AS (
  SELECT channel, count(rate) AS weeks, avg(rate) AS mean, stddev_samp(rate) AS sd FROM grid GROUP BY channel
), tiers AS (
  SELECT s.channel, s.n,
         CASE WHEN vs.mean = 0 THEN 0.0 WHEN coalesce(vs.weeks, 0) < 2 THEN NULL ELSE vs.sd / vs.mean END AS cv
  FROM (SELECT channel, count(*) AS n FROM onboarding_merchants GROUP BY channel) s LEFT JOIN vs USING (channel)
), tier AS (
  SELECT channel, n, cv,
         CASE WHEN n < 50 THEN 'needs_validation' WHEN cv > 0.25 THEN 'hypothesis' ELSE 'observed' END AS evidence_tier
  FROM tiers
)
SELECT channel, CAST(n AS BIGINT) AS n, cv, evidence_tier FROM tier
