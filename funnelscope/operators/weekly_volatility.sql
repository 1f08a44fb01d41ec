-- Per channel: sample coefficient of variation of its unrounded weekly rates.
WITH cells AS (
  SELECT cohort_week AS week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM onboarding_merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells), chans AS (SELECT DISTINCT channel FROM cells),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL ELSE x.activated / x.merchants * 100 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
),
s AS (
  SELECT channel, count(rate) AS weeks, avg(rate) AS mean, stddev_samp(rate) AS sd
  FROM grid GROUP BY channel
), all_ch AS (SELECT DISTINCT channel FROM onboarding_merchants)
SELECT a.channel, CAST(coalesce(s.weeks, 0) AS BIGINT) AS weeks, s.mean,
       CASE WHEN s.mean = 0 THEN 0.0 WHEN coalesce(s.weeks, 0) < 2 THEN NULL ELSE s.sd / s.mean END AS cv
FROM all_ch a LEFT JOIN s USING (channel)
