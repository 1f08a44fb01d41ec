-- Per channel and step: merchants at risk, those who stop there, and the share.
WITH r AS (
  SELECT m.channel, f.step_order, f.step_key,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
)
SELECT channel, CAST(step_order AS INTEGER) AS step_order, step_key,
       CAST(at_risk AS BIGINT) AS at_risk, CAST(at_risk - reached AS BIGINT) AS dropped,
       CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate
FROM r
