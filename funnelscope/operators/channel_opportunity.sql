-- Per channel: lift to the 40% target and the merchants and sales (350 each) it would add.
WITH s AS (
  SELECT channel, count(*) AS n, greatest(0.0, 40.0 - count_if(activated = 1) / count(*) * 100) AS lift
  FROM onboarding_merchants GROUP BY channel
)
SELECT channel, CAST(n AS BIGINT) AS n, floor(lift * 10 + 0.5) / 10 AS potential_lift,
       CAST(floor(lift / 100 * n + 0.5) AS BIGINT) AS expected_merchants,
       CAST(floor(floor(lift / 100 * n + 0.5) * 350.0 + 0.5) AS BIGINT) AS expected_gmv
FROM s
