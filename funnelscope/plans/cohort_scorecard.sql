-- Dashboard cohort result per channel: rate, worst step, tier, evidence, median, priority, opportunity.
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
sb AS (
  SELECT channel, CAST((CAST(n >= 50 AS INTEGER) + CAST(coalesce(device_pct >= 60, false) AS INTEGER)    + CAST(coalesce(first_time_pct >= 55, false) AS INTEGER) + CAST(coalesce(business_pct >= 40, false) AS INTEGER)    + CAST(coalesce(severity >= 1.3, false) AS INTEGER)) AS INTEGER) AS signal_count,
         list_filter([
    CASE WHEN device_pct >= 60 THEN device_pct || '% of ' || channel || ' traffic is ' || device END,
    CASE WHEN first_time_pct >= 55 THEN first_time_pct || '% are first-time sellers' END,
    CASE WHEN business_pct >= 40 THEN business_pct || '% of ' || channel || ' merchants are ' || business_type END,
    CASE WHEN severity >= 1.3 THEN channel || '''s drop at ' || worst_label || ' is '
         || printf('%.1f', floor(severity * 10 + 0.5) / 10) || 'x the cross-channel average' END
  ], lambda x: x IS NOT NULL) AS bullets
  FROM inputs
), act AS (SELECT channel, count_if(activated = 1) AS activated FROM onboarding_merchants GROUP BY channel),
score AS (
  SELECT i.channel, i.n, floor(act.activated / i.n * 1000 + 0.5) / 10 AS activation_rate,
         w.worst_step, w.worst_drop_shown AS worst_drop, dt.evidence_tier, sb.signal_count, sb.bullets,
         md.upper_median AS median_days,
         CASE WHEN w.worst_drop >= 25 THEN 'High' WHEN w.worst_drop >= 15 THEN 'Medium' ELSE 'Low' END AS impact,
         CASE coalesce(w.worst_effort, 2) WHEN 1 THEN 'Low' WHEN 3 THEN 'High' ELSE 'Medium' END AS effort,
         greatest(0.0, 40.0 - act.activated / i.n * 100) AS lift
  FROM inputs i
  JOIN act ON act.channel = i.channel
  JOIN worst w ON w.channel = i.channel
  JOIN dtiers dt ON dt.channel = i.channel
  JOIN sb ON sb.channel = i.channel
  LEFT JOIN medians md ON md.scope = 'channel' AND md.channel = i.channel
), scorecard AS (
  SELECT channel, CAST(n AS BIGINT) AS n, activation_rate, worst_step, worst_drop, evidence_tier, signal_count,
         bullets, median_days, impact, effort,
         CAST(CASE impact || '/' || effort
           WHEN 'High/Low' THEN 5 WHEN 'High/Medium' THEN 4 WHEN 'High/High' THEN 3
           WHEN 'Medium/Low' THEN 4 WHEN 'Medium/Medium' THEN 3 WHEN 'Medium/High' THEN 2
           WHEN 'Low/Low' THEN 2 WHEN 'Low/Medium' THEN 1 WHEN 'Low/High' THEN 1 END AS INTEGER) AS priority,
         floor(lift * 10 + 0.5) / 10 AS potential_lift,
         CAST(floor(lift / 100 * n + 0.5) AS BIGINT) AS expected_merchants,
         CAST(floor(floor(lift / 100 * n + 0.5) * 350.0 + 0.5) AS BIGINT) AS expected_gmv
  FROM score
)
SELECT * FROM scorecard
