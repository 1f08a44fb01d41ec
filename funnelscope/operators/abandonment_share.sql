-- Over all merchants: the step losing most merchants and its share of all losses.
WITH r AS (
  SELECT f.step_order, f.step_key,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM funnel_steps f LEFT JOIN onboarding_merchants m ON true
  GROUP BY ALL
), lost AS (
  SELECT step_order, step_key,
         CASE WHEN step_order = 1 THEN 0 ELSE greatest(at_risk - reached, 0) END AS lost
  FROM r
), top AS (
  SELECT step_key, lost FROM lost ORDER BY lost DESC, step_order LIMIT 1
), total AS (SELECT sum(lost) AS total FROM lost)
SELECT top.step_key AS top_step, CAST(top.lost AS BIGINT) AS top_lost,
       CAST(total.total AS BIGINT) AS total_lost,
       CAST(CASE WHEN total.total = 0 THEN 0 ELSE floor(top.lost / total.total * 100 + 0.5) END AS BIGINT)
         AS top_share_pct
FROM top, total
