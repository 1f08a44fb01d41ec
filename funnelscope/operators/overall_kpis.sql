-- Overview figures: totals, rate, worst pipeline channel, interpolated median, cohorts to validate.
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
), v AS (SELECT channel, days_to_activate AS d FROM onboarding_merchants WHERE days_to_activate IS NOT NULL),
scoped AS (SELECT 'channel' AS scope, channel, d FROM v UNION ALL SELECT 'overall', NULL, d FROM v),
ranked AS (
  SELECT scope, channel, d, row_number() OVER (PARTITION BY scope, channel ORDER BY d) - 1 AS pos,
         count(*) OVER (PARTITION BY scope, channel) AS k
  FROM scoped
), med AS (
  SELECT scope, channel, max(k) AS value_count,
         (max(CASE WHEN pos = (k - 1) // 2 THEN d END) + max(CASE WHEN pos = k // 2 THEN d END)) / 2 AS median,
         max(CASE WHEN pos = k // 2 THEN d END) AS upper_median
  FROM ranked GROUP BY scope, channel
), keys AS (
  SELECT DISTINCT 'channel' AS scope, channel FROM onboarding_merchants
  UNION ALL SELECT 'overall', NULL
), medians AS (
  SELECT k.scope, k.channel, CAST(coalesce(m.value_count, 0) AS BIGINT) AS value_count, m.median, m.upper_median
  FROM keys k LEFT JOIN med m ON m.scope = k.scope AND m.channel IS NOT DISTINCT FROM k.channel
),
wc AS (
  SELECT channel FROM (
    SELECT channel,
           round_even(count_if(steps_completed >= (SELECT max(step_order) FROM funnel_steps)) / count(*) * 100 * 10, 0) / 10
             AS r
    FROM onboarding_merchants GROUP BY channel) ORDER BY r, channel LIMIT 1
)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if(activated = 1) AS BIGINT) AS activated,
       count_if(activated = 1) / count(*) * 100 AS activation_rate,
       (SELECT channel FROM wc) AS worst_channel,
       (SELECT median FROM medians WHERE scope = 'overall') AS median_days,
       (SELECT CAST(count_if(evidence_tier <> 'observed') AS BIGINT) FROM tier) AS cohorts_to_validate
FROM onboarding_merchants
