-- The channel with the lowest unrounded activation rate by the activated flag.
WITH r AS (
  SELECT channel, count(*) AS n, count_if(activated = 1) / count(*) * 100 AS rate
  FROM onboarding_merchants GROUP BY channel
)
SELECT channel, CAST(n AS BIGINT) AS n, rate FROM r ORDER BY rate, channel LIMIT 1
