-- Hours from each funnel step to the next per channel: count, median and 90th percentile.
WITH firsts AS (
  SELECT e.user_id, f.step_order, min(e.event_ts) AS reached, max(e.channel) AS channel
  FROM onboarding_events e JOIN funnel_steps f ON f.event_name = e.event_name
  WHERE e.user_id IS NOT NULL AND e.event_ts IS NOT NULL GROUP BY ALL
), named AS (SELECT user_id, max(channel) AS channel FROM firsts GROUP BY user_id),
waits AS (
  SELECT n.channel, b.step_order, (epoch_us(b.reached) - epoch_us(a.reached)) / 3600000000 AS hours
  FROM firsts a JOIN firsts b ON b.user_id = a.user_id AND b.step_order = a.step_order + 1
  JOIN named n ON n.user_id = a.user_id WHERE n.channel IS NOT NULL
)
SELECT w.channel, CAST(w.step_order AS INTEGER) AS step_order, f.step_key, count(*) AS merchants,
       quantile_cont(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM waits w JOIN funnel_steps f USING (step_order) GROUP BY ALL
