-- Each device / business-type segment of each channel and step classified against its baseline.
WITH seg_rows AS (
  SELECT m.channel, f.step_order, f.step_key, m.device, m.business_type, m.steps_completed
  FROM onboarding_merchants m JOIN funnel_steps f ON m.steps_completed >= f.step_order - 1
), seg AS (
  SELECT channel, step_order, step_key, 'overall' AS dimension, CAST(NULL AS VARCHAR) AS value, steps_completed
  FROM seg_rows
  UNION ALL SELECT channel, step_order, step_key, 'device', device, steps_completed
  FROM seg_rows WHERE device IS NOT NULL AND device <> ''
  UNION ALL SELECT channel, step_order, step_key, 'business_type', business_type, steps_completed
  FROM seg_rows WHERE business_type IS NOT NULL AND business_type <> ''
), seg_agg AS (
  SELECT channel, step_order, step_key, dimension, value, count(*) AS at_risk,
         count_if(steps_completed = step_order - 1) AS dropped
  FROM seg GROUP BY ALL
), seg_rate AS (SELECT *, dropped / at_risk * 100 AS drop_rate FROM seg_agg),
segs AS (
  SELECT r.*, b.drop_rate AS baseline, r.drop_rate - b.drop_rate AS delta_points
  FROM seg_rate r JOIN seg_rate b
    ON b.channel = r.channel AND b.step_order = r.step_order AND b.dimension = 'overall'
), anomalies AS (
  SELECT channel, step_order, dimension, value, at_risk, dropped, baseline,
         floor(drop_rate * 10 + 0.5) / 10 AS rate_shown,
         floor(delta_points * 10 + 0.5) / 10 AS delta_shown,
         CASE WHEN (CASE WHEN baseline = 0 THEN 1.0 ELSE drop_rate / baseline END) >= 1.5 THEN 'abnormal'
              WHEN abs(delta_points) >= 2 THEN 'elevated' ELSE 'normal' END AS tier
  FROM segs WHERE dimension <> 'overall'
)
SELECT channel, CAST(step_order AS INTEGER) AS step_order, dimension, value,
       CAST(at_risk AS BIGINT) AS at_risk, CAST(dropped AS BIGINT) AS dropped, rate_shown, delta_shown, tier,
       CAST(row_number() OVER (PARTITION BY channel, step_order, dimension ORDER BY rate_shown DESC, value)
            AS INTEGER) AS rank
FROM anomalies
