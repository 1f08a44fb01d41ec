-- Alerts: dashboard spikes, cohorts needing more data, cohorts 5+ points below the 35% industry rate.
WITH d AS (
  SELECT m.channel, f.step_order, f.step_key, f.label, f.effort,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), dr AS (
  SELECT *, CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate FROM d
), peer AS (
  SELECT step_key, coalesce(avg(CASE WHEN at_risk > 0 THEN drop_rate END), 0.0) AS avg_drop_rate
  FROM dr GROUP BY step_key
), worst AS (
  SELECT channel, step_key AS worst_step, label AS worst_label, effort AS worst_effort, drop_rate AS worst_drop,
         floor(drop_rate * 10 + 0.5) / 10 AS worst_drop_shown
  FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY drop_rate DESC, step_order) AS rk
        FROM dr WHERE step_order >= 2) WHERE rk = 1
), sev AS (
  SELECT w.*, CASE WHEN p.avg_drop_rate = 0 THEN 1.0 ELSE w.worst_drop / p.avg_drop_rate END AS severity
  FROM worst w JOIN peer p ON p.step_key = w.worst_step
), sizes AS (SELECT channel, count(*) AS n FROM onboarding_merchants GROUP BY channel),
vals AS (
  SELECT channel, 'device' AS dimension, device AS value FROM onboarding_merchants
  UNION ALL SELECT channel, 'business_type', business_type FROM onboarding_merchants
), cnt AS (
  SELECT channel, dimension, value, count(*) AS value_rows FROM vals
  WHERE value IS NOT NULL AND value <> '' GROUP BY ALL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, dimension ORDER BY value_rows DESC, value) AS rk
                 FROM cnt) WHERE rk = 1
), dom AS (
  SELECT s.channel, s.n, dm.dimension, b.value, b.value_rows,
         CAST(floor(b.value_rows / s.n * 100 + 0.5) AS BIGINT) AS share_pct
  FROM sizes s CROSS JOIN (VALUES ('device'), ('business_type')) dm(dimension)
  LEFT JOIN best b ON b.channel = s.channel AND b.dimension = dm.dimension
), ft AS (
  SELECT channel,
         CASE WHEN bool_or(seller_type IS NOT NULL AND seller_type <> '')
              THEN CAST(floor(count_if(contains(lower(seller_type), 'first')) / count(*) * 100 + 0.5) AS BIGINT) END
           AS first_time_pct
  FROM onboarding_merchants GROUP BY channel
), inputs AS (
  SELECT s.channel, s.n, dv.value AS device, dv.share_pct AS device_pct, bz.value AS business_type,
         bz.share_pct AS business_pct, ft.first_time_pct, sev.worst_step, sev.worst_label, sev.severity
  FROM sizes s
  LEFT JOIN dom dv ON dv.channel = s.channel AND dv.dimension = 'device'
  LEFT JOIN dom bz ON bz.channel = s.channel AND bz.dimension = 'business_type'
  LEFT JOIN ft ON ft.channel = s.channel
  LEFT JOIN sev ON sev.channel = s.channel
), dm AS (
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
),
pc AS (
  SELECT s.channel, s.n, floor(s.a / s.n * 1000 + 0.5) / 10 AS rate, dt.evidence_tier, w.worst_step
  FROM (SELECT channel, count(*) AS n, count_if(activated = 1) AS a FROM onboarding_merchants GROUP BY channel) s
  JOIN dtiers dt USING (channel) JOIN worst w USING (channel)
)
SELECT CASE WHEN direction = 'drop' THEN 'critical' ELSE 'info' END AS type,
       channel || ' activation ' || CASE WHEN direction = 'drop' THEN 'dropped' ELSE 'rose' END || ' '
         || printf('%.1f', floor(abs(to_rate - from_rate) * 10 + 0.5) / 10) || ' pts in ' || week AS text,
       channel, CAST(NULL AS VARCHAR) AS step
FROM dspikes
UNION ALL
SELECT 'warning', channel || ' needs more data before its explanation can be trusted (n=' || n || ')', channel, worst_step
FROM pc WHERE evidence_tier = 'needs_validation'
UNION ALL
SELECT 'warning', channel || ' is ' || printf('%.1f', floor((35.0 - rate) * 10 + 0.5) / 10)
         || ' pts below the industry benchmark', channel, worst_step
FROM pc WHERE rate < 35.0 - 5.0
