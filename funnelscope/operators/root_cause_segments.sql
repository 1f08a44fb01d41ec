-- Broadest device, business type and seller type combinations that lose at least 1.5 times the channel's share at a step.
WITH at_risk AS (
  SELECT m.channel, f.step_order, f.step_key, nullif(device, '') AS device, nullif(business_type, '') AS business_type,
         nullif(seller_type, '') AS seller_type, m.steps_completed = f.step_order - 1 AS drops
  FROM onboarding_merchants m JOIN funnel_steps f ON m.steps_completed >= f.step_order - 1
), cells AS (
  SELECT channel, step_order, step_key, device, business_type, seller_type, count(*) AS n, count_if(drops) AS dropped,
         grouping(device) AS no_device, grouping(business_type) AS no_business, grouping(seller_type) AS no_seller
  FROM at_risk GROUP BY channel, step_order, step_key, CUBE (device, business_type, seller_type)
), abnormal AS (
  SELECT s.*, b.n AS all_n, b.dropped AS all_dropped
  FROM cells s JOIN cells b ON b.channel = s.channel AND b.step_order = s.step_order
    AND b.no_device + b.no_business + b.no_seller = 3
  WHERE s.no_device + s.no_business + s.no_seller < 3 AND s.n >= 50 AND b.dropped > 0
    AND (s.no_device = 1 OR s.device IS NOT NULL) AND (s.no_business = 1 OR s.business_type IS NOT NULL)
    AND (s.no_seller = 1 OR s.seller_type IS NOT NULL) AND 2 * s.dropped * b.n >= 3 * b.dropped * s.n
)
SELECT channel, CAST(step_order AS INTEGER) AS step_order, step_key, device, business_type, seller_type,
       CAST(n AS BIGINT) AS at_risk, CAST(dropped AS BIGINT) AS dropped, dropped / n * 100 AS drop_rate,
       all_dropped / all_n * 100 AS baseline_rate, dropped - n * (all_dropped / all_n * 100) / 100 AS excess
FROM abnormal a
WHERE NOT EXISTS (
  SELECT 1 FROM abnormal w
  WHERE w.channel = a.channel AND w.step_order = a.step_order
    AND w.no_device + w.no_business + w.no_seller > a.no_device + a.no_business + a.no_seller
    AND (w.device IS NULL OR w.device = a.device) AND (w.business_type IS NULL OR w.business_type = a.business_type)
    AND (w.seller_type IS NULL OR w.seller_type = a.seller_type))
