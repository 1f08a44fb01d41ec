-- One explanation prompt per cohort of the cohort insights, worded by evidence tier.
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
), bp AS (
  SELECT m.channel, f.step_order, f.step_key,
         round_even(count_if(m.steps_completed >= f.step_order) / count(*) * 100 * 10, 0) / 10 AS pct
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), bpts AS (
  SELECT cur.channel, cur.step_order, cur.step_key, prev.pct - cur.pct AS points
  FROM bp cur JOIN bp prev ON prev.channel = cur.channel AND prev.step_order = cur.step_order - 1
), bd AS (
  SELECT channel, step_key AS biggest_drop_step, round_even(points * 10, 0) / 10 AS drop_percentage
  FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY points DESC, step_order) AS rk FROM bpts)
  WHERE rk = 1
), st AS (
  SELECT channel, count(*) AS n,
         round_even(count_if(steps_completed >= (SELECT max(step_order) FROM funnel_steps)) / count(*) * 100 * 10, 0) / 10
           AS activation_rate
  FROM onboarding_merchants GROUP BY channel
), insights AS (
  SELECT st.channel, CAST(st.n AS BIGINT) AS n, st.activation_rate, bd.biggest_drop_step, bd.drop_percentage,
         tier.evidence_tier, md.median AS median_days_to_activate
  FROM st JOIN bd USING (channel) JOIN tier USING (channel)
  LEFT JOIN medians md ON md.scope = 'channel' AND md.channel = st.channel
  WHERE st.channel IS NOT NULL
),
shape AS (
  SELECT channel, '{' || string_agg('"' || step_key || '":' || CAST(pct AS VARCHAR), ',' ORDER BY step_order) || '}'
           AS funnel_json
  FROM bp GROUP BY channel
), toned AS (
  SELECT i.*, s.funnel_json,
         CASE i.evidence_tier WHEN 'observed' THEN 'confident' WHEN 'hypothesis' THEN 'hypothesis'
              WHEN 'needs_validation' THEN 'low_confidence' END AS tone,
         CASE i.evidence_tier
           WHEN 'observed' THEN 'The pattern is stable and well sampled, so state the most likely cause plainly.'
           WHEN 'hypothesis' THEN 'Weekly rates move a lot, so present the cause as a hypothesis to test, not as a fact.'
           WHEN 'needs_validation' THEN 'The sample is small, so offer a tentative, low-confidence guess and say that more data is needed.'
         END AS instruction
  FROM insights i LEFT JOIN shape s USING (channel)
)
SELECT channel, evidence_tier AS tier, tone, funnel_json,
       'You are a growth analyst reviewing a merchant onboarding funnel.' || chr(10)
       || 'Cohort (acquisition channel): ' || channel || chr(10)
       || 'Merchants in cohort: ' || n || chr(10)
       || 'Evidence tier: ' || evidence_tier || chr(10)
       || 'Activation rate: ' || CAST(activation_rate AS VARCHAR) || '%' || chr(10)
       || 'Funnel, percent of the cohort reaching each step: ' || funnel_json || chr(10)
       || 'Biggest drop: ' || biggest_drop_step || ' (' || CAST(drop_percentage AS VARCHAR) || ' points)' || chr(10)
       || instruction || chr(10)
       || 'Answer in exactly three lines:' || chr(10)
       || 'WHY: the most likely reason merchants stop at that step' || chr(10)
       || 'FIX: one concrete product change to try' || chr(10)
       || 'METRIC: the number that would show the fix worked' AS prompt
FROM toned
