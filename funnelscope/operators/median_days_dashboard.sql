-- Median days to launch, overall and per channel; even counts take the upper middle value.
WITH v AS (SELECT channel, days_to_activate AS d FROM onboarding_merchants WHERE days_to_activate IS NOT NULL),
scoped AS (SELECT 'channel' AS scope, channel, d FROM v UNION ALL SELECT 'overall', NULL, d FROM v),
ranked AS (
  SELECT scope, channel, d, row_number() OVER (PARTITION BY scope, channel ORDER BY d) - 1 AS pos,
         count(*) OVER (PARTITION BY scope, channel) AS k
  FROM scoped
), med AS (
  SELECT scope, channel, max(k) AS value_count,
         (max(CASE WHEN pos = (k - 1) // 2 THEN d END) + max(CASE WHEN pos = k // 2 THEN d END)) / 2 AS median,
         max(CASE WHEN pos = k // 2 THEN d END) AS upper_median
  FROM ranked GROUP BY scope, channel
), keys AS (
  SELECT DISTINCT 'channel' AS scope, channel FROM onboarding_merchants
  UNION ALL SELECT 'overall', NULL
), medians AS (
  SELECT k.scope, k.channel, CAST(coalesce(m.value_count, 0) AS BIGINT) AS value_count, m.median, m.upper_median
  FROM keys k LEFT JOIN med m ON m.scope = k.scope AND m.channel IS NOT DISTINCT FROM k.channel
)
SELECT scope, channel, value_count, upper_median AS median FROM medians
