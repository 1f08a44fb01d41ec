-- What each segment contributed to a channel's change in activation at a dashboard spike.
WITH m AS (
  SELECT channel, activated, device, business_type, seller_type,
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
moves AS (
  SELECT channel, week, lag(week) OVER (PARTITION BY channel ORDER BY week) AS before, lag(rate) OVER (PARTITION BY channel ORDER BY week) AS prev, rate AS cur FROM grid
), spikes AS (
  SELECT channel, week, before,
         CASE WHEN cur < prev THEN 'drop' ELSE 'rise' END AS direction
  FROM moves
  WHERE prev IS NOT NULL AND cur IS NOT NULL AND prev > 0 AND abs(cur - prev) / prev > 0.35
), seg AS (
  SELECT s.channel, s.week, s.direction, d.dimension,
         nullif(CASE d.dimension WHEN 'device' THEN m.device WHEN 'business_type' THEN m.business_type ELSE m.seller_type END, '') AS value,
         count_if(m.week = s.before) AS mb, count_if(m.week = s.before AND m.activated = 1) AS ab,
         count_if(m.week = s.week) AS ma, count_if(m.week = s.week AND m.activated = 1) AS aa
  FROM spikes s JOIN m ON m.channel = s.channel AND m.week IN (s.before, s.week)
  CROSS JOIN (VALUES ('device'), ('business_type'), ('seller_type')) d(dimension)
  GROUP BY ALL
), whole AS (SELECT channel, week, dimension, sum(mb) AS nb, sum(ab) AS tb, sum(ma) AS na FROM seg GROUP BY ALL),
points AS (
  SELECT seg.*, 100 * ((aa - tb / nb * ma) / na - (ab - tb / nb * mb) / nb) AS p FROM seg JOIN whole USING (channel, week, dimension)
)
SELECT channel, week, direction, dimension, value, mb AS merchants_before, ab AS activated_before, ma AS merchants_after,
       aa AS activated_after, CASE WHEN abs(p) <= 1e-9 THEN 0.0 ELSE p END AS contribution
FROM points
