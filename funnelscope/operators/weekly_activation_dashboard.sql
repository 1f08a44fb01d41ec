-- Dense grid of Monday weeks by every channel of the table: activation %, halves up.
WITH m AS (
  SELECT channel, activated,
         CASE WHEN try_cast(trim(cohort_week) AS DATE) IS NOT NULL
              THEN strftime(date_trunc('week', CAST(trim(cohort_week) AS DATE)), '%Y-%m-%d')
              ELSE trim(cohort_week) END AS week
  FROM onboarding_merchants
), cells AS (
  SELECT week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM m WHERE week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells),
chans AS (SELECT DISTINCT channel FROM onboarding_merchants)
SELECT w.week, c.channel, CAST(coalesce(x.merchants, 0) AS BIGINT) AS merchants,
       CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL
            ELSE floor(x.activated / x.merchants * 1000 + 0.5) / 10 END AS rate
FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
