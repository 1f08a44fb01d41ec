-- Distinct non-empty values of the four filter dimensions, and whether any row has a week.
WITH v AS (
  SELECT 'channel' AS dimension, channel AS value FROM onboarding_merchants
  UNION ALL SELECT 'device', device FROM onboarding_merchants
  UNION ALL SELECT 'business_type', business_type FROM onboarding_merchants
  UNION ALL SELECT 'seller_type', seller_type FROM onboarding_merchants
)
SELECT DISTINCT dimension, value,
       (SELECT coalesce(bool_or(cohort_week IS NOT NULL), false) FROM onboarding_merchants) AS has_week
FROM v WHERE value IS NOT NULL AND value <> ''
