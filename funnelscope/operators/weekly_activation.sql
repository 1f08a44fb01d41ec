-- Dense grid of every week (as given) by every channel with a week: unrounded activation %.
WITH cells AS (
  SELECT cohort_week AS week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM onboarding_merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells), chans AS (SELECT DISTINCT channel FROM cells)
SELECT w.week, c.channel, CAST(coalesce(x.merchants, 0) AS BIGINT) AS merchants,
       CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL ELSE x.activated / x.merchants * 100 END AS rate
FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
