-- Per channel and step: merchants reaching the step and their percent, halves up.
WITH reach AS (
  SELECT m.channel, f.step_order, f.step_key, f.label,
         count(*) AS n, count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
)
SELECT channel, CAST(step_order AS INTEGER) AS step_order, step_key, label,
       CAST(n AS BIGINT) AS n, CAST(reached AS BIGINT) AS reached,
       floor(reached / n * 1000 + 0.5) / 10 AS pct
FROM reach
