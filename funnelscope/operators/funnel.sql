-- Per channel and step: merchants reaching the step and their percent, halves to even.
WITH reach AS (
  SELECT m.channel, f.step_order, f.step_key,
         count(*) AS n, count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
)
SELECT channel, CAST(step_order AS INTEGER) AS step_order, step_key,
       CAST(n AS BIGINT) AS n, CAST(reached AS BIGINT) AS reached,
       round_even(reached / n * 100 * 10, 0) / 10 AS pct
FROM reach
