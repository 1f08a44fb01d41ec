-- Activation percent by business type and device (halves to even) and by channel (unrounded).
WITH v AS (
  SELECT 'business_type' AS dimension, business_type AS value, activated FROM onboarding_merchants
  UNION ALL SELECT 'device', device, activated FROM onboarding_merchants
  UNION ALL SELECT 'channel', channel, activated FROM onboarding_merchants
), a AS (
  SELECT dimension, value, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT dimension, value, CAST(merchants AS BIGINT) AS merchants,
       CASE WHEN dimension = 'channel' THEN activated / merchants * 100
            ELSE round_even(activated / merchants * 100 * 10, 0) / 10 END AS activation_pct
FROM a
