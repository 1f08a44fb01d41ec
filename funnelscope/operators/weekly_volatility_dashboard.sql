-- Per channel: population coefficient of variation of its rounded Monday-week rates.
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
chans AS (SELECT DISTINCT channel FROM onboarding_merchants),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL
              ELSE floor(x.activated / x.merchants * 1000 + 0.5) / 10 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
),
s AS (
  SELECT channel, count(rate) AS weeks, avg(rate) AS mean, stddev_pop(rate) AS sd
  FROM grid GROUP BY channel
), all_ch AS (SELECT DISTINCT channel FROM onboarding_merchants)
SELECT a.channel, CAST(coalesce(s.weeks, 0) AS BIGINT) AS weeks, coalesce(s.mean, 0.0) AS mean,
       CASE WHEN coalesce(s.mean, 0) = 0 THEN 1.0 ELSE s.sd / s.mean END AS cv
FROM all_ch a LEFT JOIN s USING (channel)
