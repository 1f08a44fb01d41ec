-- Per channel: worst-step drop rate over the cross-channel average at that step.
WITH r AS (
  SELECT m.channel, f.step_order, f.step_key,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), d AS (
  SELECT channel, step_order, step_key, at_risk,
         CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate
  FROM r
), peer AS (
  SELECT step_key, coalesce(avg(CASE WHEN at_risk > 0 THEN drop_rate END), 0.0) AS avg_drop_rate
  FROM d GROUP BY step_key
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY drop_rate DESC, step_order) AS rk
  FROM d WHERE step_order >= 2
), s AS (
  SELECT w.channel, w.step_key AS worst_step,
         CASE WHEN p.avg_drop_rate = 0 THEN 1.0 ELSE w.drop_rate / p.avg_drop_rate END AS severity
  FROM ranked w JOIN peer p USING (step_key) WHERE w.rk = 1
)
SELECT channel, worst_step, severity, severity >= 1.3 AS severe FROM s
