-- The pipeline weekly grid pivoted: one row per week, one column per named channel.
WITH cells AS (
  SELECT cohort_week AS week, channel, count(*) AS merchants, count_if(activated = 1) AS activated
  FROM onboarding_merchants WHERE cohort_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT week FROM cells), chans AS (SELECT DISTINCT channel FROM cells),
grid AS (
  SELECT w.week, c.channel,
         CASE WHEN coalesce(x.merchants, 0) = 0 THEN NULL ELSE x.activated / x.merchants * 100 END AS rate
  FROM weeks w CROSS JOIN chans c LEFT JOIN cells x ON x.week = w.week AND x.channel = c.channel
)
SELECT week, CAST(dense_rank() OVER (ORDER BY week) AS INTEGER) AS position,
       max(CASE WHEN channel = 'Paid Social' THEN rate END) AS paid_social,
       max(CASE WHEN channel = 'Search Ads' THEN rate END) AS search_ads,
       max(CASE WHEN channel = 'Organic' THEN rate END) AS organic,
       max(CASE WHEN channel = 'Partner Referral' THEN rate END) AS partner_referral,
       max(CASE WHEN channel = 'Marketplace App' THEN rate END) AS marketplace_app,
       max(CASE WHEN channel = 'Affiliate' THEN rate END) AS affiliate,
       max(CASE WHEN channel = 'Podcast Promo' THEN rate END) AS podcast_promo
FROM grid GROUP BY week
