-- Share of each channel's and signup week's merchants launched within 1 to 56 days, as of 2026-12-28.
WITH named AS (
  SELECT e.user_id, max(e.channel) AS channel,
         min(epoch_us(e.event_ts)) FILTER (f.step_order = 1) AS signup,
         min(epoch_us(e.event_ts)) FILTER (f.step_order = 6) AS launch
  FROM onboarding_events e JOIN funnel_steps f ON f.event_name = e.event_name
  WHERE e.user_id IS NOT NULL AND e.event_ts IS NOT NULL GROUP BY e.user_id
), signups AS (
  SELECT *, CAST(date_trunc('week', make_timestamp(signup)) AS DATE) AS signup_week
  FROM named WHERE channel IS NOT NULL AND signup IS NOT NULL
)
SELECT channel, signup_week, CAST(d AS INTEGER) AS day, count(*) AS merchants,
       count(*) FILTER (launch - signup < d * 86400000000) AS launched,
       count(*) FILTER (launch - signup < d * 86400000000) / count(*) * 100 AS launched_pct
FROM signups, range(1, 57) AS days(d)
WHERE signup_week + 7 + CAST(d AS INTEGER) <= DATE '2026-12-28'
GROUP BY ALL
