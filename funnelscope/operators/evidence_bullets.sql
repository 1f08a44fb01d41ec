-- One sentence per passed evidence check (sample size excluded), in fixed order.
WITH d AS (
  SELECT m.channel, f.step_order, f.step_key, f.label, f.effort,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), dr AS (
  SELECT *, CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate FROM d
), peer AS (
  SELECT step_key, coalesce(avg(CASE WHEN at_risk > 0 THEN drop_rate END), 0.0) AS avg_drop_rate
  FROM dr GROUP BY step_key
), worst AS (
  SELECT channel, step_key AS worst_step, label AS worst_label, effort AS worst_effort, drop_rate AS worst_drop,
         floor(drop_rate * 10 + 0.5) / 10 AS worst_drop_shown
  FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY drop_rate DESC, step_order) AS rk
        FROM dr WHERE step_order >= 2) WHERE rk = 1
), sev AS (
  SELECT w.*, CASE WHEN p.avg_drop_rate = 0 THEN 1.0 ELSE w.worst_drop / p.avg_drop_rate END AS severity
  FROM worst w JOIN peer p ON p.step_key = w.worst_step
), sizes AS (SELECT channel, count(*) AS n FROM onboarding_merchants GROUP BY channel),
vals AS (
  SELECT channel, 'device' AS dimension, device AS value FROM onboarding_merchants
  UNION ALL SELECT channel, 'business_type', business_type FROM onboarding_merchants
), cnt AS (
  SELECT channel, dimension, value, count(*) AS value_rows FROM vals
  WHERE value IS NOT NULL AND value <> '' GROUP BY ALL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, dimension ORDER BY value_rows DESC, value) AS rk
                 FROM cnt) WHERE rk = 1
), dom AS (
  SELECT s.channel, s.n, dm.dimension, b.value, b.value_rows,
         CAST(floor(b.value_rows / s.n * 100 + 0.5) AS BIGINT) AS share_pct
  FROM sizes s CROSS JOIN (VALUES ('device'), ('business_type')) dm(dimension)
  LEFT JOIN best b ON b.channel = s.channel AND b.dimension = dm.dimension
), ft AS (
  SELECT channel,
         CASE WHEN bool_or(seller_type IS NOT NULL AND seller_type <> '')
              THEN CAST(floor(count_if(contains(lower(seller_type), 'first')) / count(*) * 100 + 0.5) AS BIGINT) END
           AS first_time_pct
  FROM onboarding_merchants GROUP BY channel
), inputs AS (
  SELECT s.channel, s.n, dv.value AS device, dv.share_pct AS device_pct, bz.value AS business_type,
         bz.share_pct AS business_pct, ft.first_time_pct, sev.worst_step, sev.worst_label, sev.severity
  FROM sizes s
  LEFT JOIN dom dv ON dv.channel = s.channel AND dv.dimension = 'device'
  LEFT JOIN dom bz ON bz.channel = s.channel AND bz.dimension = 'business_type'
  LEFT JOIN ft ON ft.channel = s.channel
  LEFT JOIN sev ON sev.channel = s.channel
)
SELECT channel, list_filter([
    CASE WHEN device_pct >= 60 THEN device_pct || '% of ' || channel || ' traffic is ' || device END,
    CASE WHEN first_time_pct >= 55 THEN first_time_pct || '% are first-time sellers' END,
    CASE WHEN business_pct >= 40 THEN business_pct || '% of ' || channel || ' merchants are ' || business_type END,
    CASE WHEN severity >= 1.3 THEN channel || '''s drop at ' || worst_label || ' is '
         || printf('%.1f', floor(severity * 10 + 0.5) / 10) || 'x the cross-channel average' END
  ], lambda x: x IS NOT NULL) AS bullets FROM inputs
