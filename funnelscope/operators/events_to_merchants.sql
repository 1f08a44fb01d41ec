-- Merchant rows rolled up from step events, lookback opening at the log's first UTC day.
WITH cut AS (SELECT CAST(CAST(min(event_ts) AS DATE) AS TIMESTAMPTZ) AS start FROM onboarding_events),
kept AS (
  SELECT e.*, f.step_order FROM onboarding_events e JOIN funnel_steps f ON f.event_name = e.event_name
  WHERE e.event_ts >= (SELECT start FROM cut)
), u AS (
  SELECT user_id, max(channel) AS channel, max(business_type) AS business_type, max(seller_type) AS seller_type,
         max(device) AS device, min(event_ts) AS first_ts, max(step_order) AS steps,
         min(CASE WHEN step_order = 1 THEN event_ts END) AS signup_ts,
         max(CASE WHEN step_order = (SELECT max(step_order) FROM funnel_steps) THEN event_ts END) AS launch_ts
  FROM kept GROUP BY user_id
)
SELECT user_id, channel, business_type, seller_type, device,
       CAST(date_trunc('week', CAST(first_ts AS DATE)) AS DATE) AS cohort_week,
       CAST(steps AS INTEGER) AS steps_completed,
       (SELECT step_key FROM funnel_steps WHERE step_order = steps + 1) AS dropped_at_step,
       steps = (SELECT max(step_order) FROM funnel_steps) AS activated,
       CAST(CAST(launch_ts AS DATE) - CAST(signup_ts AS DATE) AS DOUBLE) AS days_to_activate
FROM u
