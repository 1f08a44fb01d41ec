-- Per channel: the step (2 onwards) with the highest conditional drop rate; earliest wins.
WITH r AS (
  SELECT m.channel, f.step_order, f.step_key,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), d AS (
  SELECT channel, step_order, step_key,
         CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate
  FROM r WHERE step_order >= 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY drop_rate DESC, step_order) AS rk FROM d
)
SELECT channel, step_key AS worst_step, drop_rate AS worst_drop,
       floor(drop_rate * 10 + 0.5) / 10 AS worst_drop_shown
FROM ranked WHERE rk = 1
