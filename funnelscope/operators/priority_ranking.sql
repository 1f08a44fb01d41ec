-- Channels ranked by priority stars (ties by name) with step, impact, effort and merchants.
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
), t AS (
  SELECT channel, worst_step,
         CASE WHEN worst_drop >= 25 THEN 'High' WHEN worst_drop >= 15 THEN 'Medium' ELSE 'Low' END AS impact,
         CASE coalesce(worst_effort, 2) WHEN 1 THEN 'Low' WHEN 3 THEN 'High' ELSE 'Medium' END AS effort
  FROM worst
), p AS (
  SELECT *, CASE impact || '/' || effort
         WHEN 'High/Low' THEN 5 WHEN 'High/Medium' THEN 4 WHEN 'High/High' THEN 3
         WHEN 'Medium/Low' THEN 4 WHEN 'Medium/Medium' THEN 3 WHEN 'Medium/High' THEN 2
         WHEN 'Low/Low' THEN 2 WHEN 'Low/Medium' THEN 1 WHEN 'Low/High' THEN 1 END AS priority
  FROM t
), o AS (
  SELECT channel, count(*) AS n, greatest(0.0, 40.0 - count_if(activated = 1) / count(*) * 100) AS lift
  FROM onboarding_merchants GROUP BY channel
)
SELECT CAST(row_number() OVER (ORDER BY p.priority DESC, p.channel) AS INTEGER) AS rank, p.channel,
       CAST(p.priority AS INTEGER) AS priority, p.worst_step, p.impact, p.effort,
       CAST(floor(o.lift / 100 * o.n + 0.5) AS BIGINT) AS expected_merchants
FROM p JOIN o USING (channel)
