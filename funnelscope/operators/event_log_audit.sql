-- Per event name: what the rollup takes it for, its faulty rows, and merchants that a misspelling leaves behind.
WITH named AS (
  SELECT e.*, x.step_order AS exact, f.step_order AS meant, f.step_key
  FROM onboarding_events e
  LEFT JOIN funnel_steps x ON x.event_name = e.event_name
  LEFT JOIN funnel_steps f ON lower(f.event_name) = lower(trim(e.event_name, E' \t\n\x0b\x0c\r'))
), highest AS (
  SELECT user_id, max(exact) AS step FROM named WHERE event_ts IS NOT NULL GROUP BY user_id
), behind AS (
  SELECT n.event_name, count(DISTINCT n.user_id) AS merchants
  FROM named n JOIN highest h USING (user_id)
  WHERE n.event_ts IS NOT NULL AND n.exact IS NULL AND n.meant > coalesce(h.step, 0) GROUP BY ALL
), kept AS (SELECT event_name, count(*) AS n FROM (SELECT DISTINCT * FROM onboarding_events) GROUP BY ALL)
SELECT n.event_name,
       CASE WHEN n.exact IS NOT NULL THEN 'step' WHEN n.meant IS NOT NULL THEN 'misspelt' ELSE 'other' END AS kind,
       n.step_key, count(*) AS row_count, count(*) - any_value(k.n) AS replays,
       count_if(n.user_id IS NULL) AS without_user, count_if(n.event_ts IS NULL) AS without_time,
       coalesce(any_value(b.merchants), 0) AS merchants_behind
FROM named n JOIN kept k USING (event_name) LEFT JOIN behind b USING (event_name)
GROUP BY n.event_name, kind, n.step_key
