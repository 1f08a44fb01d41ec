-- Per channel and step: at risk, dropped and drop rate overall and per device, business type and seller type.
WITH at_risk AS (
  SELECT m.*, f.step_order, f.step_key, m.steps_completed = f.step_order - 1 AS drops
  FROM onboarding_merchants m JOIN funnel_steps f ON m.steps_completed >= f.step_order - 1
), cells AS (
  SELECT channel, step_order, step_key, device, business_type, seller_type,
         grouping(device, business_type, seller_type) AS level, count(*) AS n, count_if(drops) AS dropped
  FROM at_risk
  GROUP BY GROUPING SETS ((channel, step_order, step_key), (channel, step_order, step_key, device),
                          (channel, step_order, step_key, business_type), (channel, step_order, step_key, seller_type))
), named AS (
  SELECT channel, step_order, step_key, n, dropped, dropped / n * 100 AS drop_rate,
         CASE level WHEN 7 THEN 'overall' WHEN 3 THEN 'device' WHEN 5 THEN 'business_type' ELSE 'seller_type' END AS dimension,
         coalesce(device, business_type, seller_type) AS value
  FROM cells
)
SELECT s.channel, CAST(s.step_order AS INTEGER) AS step_order, s.step_key, s.dimension, s.value,
       CAST(s.n AS BIGINT) AS at_risk, CAST(s.dropped AS BIGINT) AS dropped, s.drop_rate,
       s.drop_rate - b.drop_rate AS delta_points
FROM named s JOIN named b ON s.channel = b.channel AND s.step_order = b.step_order AND b.dimension = 'overall'
WHERE s.dimension = 'overall' OR s.value <> ''
