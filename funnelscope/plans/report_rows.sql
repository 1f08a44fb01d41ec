-- Report rows: cohort insights with tier label and saved explanation, and one text row per spike.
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
), latest AS (
  SELECT channel, arg_max(reply, (requested_at, call_id)) AS reply
  FROM explanation_calls WHERE channel IS NOT NULL AND reply IS NOT NULL GROUP BY channel
), store AS (
  SELECT channel, regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'WHY:'))[-1], 'WHY:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS why, regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'FIX:'))[-1], 'FIX:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS fix,
         regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'METRIC:'))[-1], 'METRIC:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS metric
  FROM latest
),
moves AS (
  SELECT channel, week, lag(rate) OVER (PARTITION BY channel ORDER BY week) AS prev, rate AS cur FROM grid
), spikes AS (
  SELECT channel, week, round_even(prev * 10, 0) / 10 AS from_rate, round_even(cur * 10, 0) / 10 AS to_rate,
         CASE WHEN cur < prev THEN 'drop' ELSE 'rise' END AS direction
  FROM moves WHERE prev IS NOT NULL AND cur IS NOT NULL AND prev > 0 AND abs(cur - prev) / prev > 0.35
)
SELECT 'cohort' AS kind, i.channel, i.n, i.activation_rate, i.biggest_drop_step, i.drop_percentage,
       CASE i.evidence_tier WHEN 'observed' THEN '✅ Observed pattern' WHEN 'hypothesis' THEN '🟡 AI hypothesis'
            WHEN 'needs_validation' THEN '🔴 Needs validation' END AS tier_label,
       coalesce(s.why, 'N/A') AS why, coalesce(s.fix, 'N/A') AS fix, coalesce(s.metric, 'N/A') AS metric,
       CAST(NULL AS VARCHAR) AS text
FROM insights i LEFT JOIN store s USING (channel)
UNION ALL
SELECT 'spike', channel, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       channel || ': activation ' || direction || ' from ' || printf('%.1f', from_rate) || '% to '
         || printf('%.1f', to_rate) || '% (week ' || week || ')'
FROM spikes
