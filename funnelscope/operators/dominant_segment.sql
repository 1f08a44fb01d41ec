-- Per channel and dimension: the most common non-empty value and its share of all rows.
WITH sizes AS (SELECT channel, count(*) AS n FROM onboarding_merchants GROUP BY channel),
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
SELECT channel, dimension, value, CAST(value_rows AS BIGINT) AS value_rows, share_pct FROM dom
