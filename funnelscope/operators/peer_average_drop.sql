-- Per step: plain mean of channel drop rates over channels with someone at risk.
WITH r AS (
  SELECT m.channel, f.step_order,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), d AS (
  SELECT channel, step_order, at_risk,
         CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate
  FROM r
), a AS (
  SELECT step_order, count_if(at_risk > 0) AS channels,
         avg(CASE WHEN at_risk > 0 THEN drop_rate END) AS avg_drop_rate
  FROM d GROUP BY step_order
)
SELECT CAST(f.step_order AS INTEGER) AS step_order, f.step_key,
       CAST(coalesce(a.channels, 0) AS BIGINT) AS channels,
       coalesce(a.avg_drop_rate, 0.0) AS avg_drop_rate
FROM funnel_steps f LEFT JOIN a USING (step_order)
