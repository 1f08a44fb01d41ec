-- The channel with the worst shown step drop against the channel losing fewest at that step.
WITH d AS (
  SELECT m.channel, f.step_order, f.step_key, f.label, f.effort,
         count_if(m.steps_completed >= f.step_order - 1) AS at_risk,
         count_if(m.steps_completed >= f.step_order) AS reached
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), dr AS (
  SELECT *, CASE WHEN at_risk = 0 THEN 0.0 ELSE (at_risk - reached) / at_risk * 100 END AS drop_rate FROM d
), peer AS (
  SELECT step_key, coalesce(avg(CASE WHEN at_risk > 0 THEN drop_rate END), 0.0) AS avg_drop_rate
  FROM dr GROUP BY step_key
), worst AS (
  SELECT channel, step_key AS worst_step, label AS worst_label, effort AS worst_effort, drop_rate AS worst_drop,
         floor(drop_rate * 10 + 0.5) / 10 AS worst_drop_shown
  FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY drop_rate DESC, step_order) AS rk
        FROM dr WHERE step_order >= 2) WHERE rk = 1
), sev AS (
  SELECT w.*, CASE WHEN p.avg_drop_rate = 0 THEN 1.0 ELSE w.worst_drop / p.avg_drop_rate END AS severity
  FROM worst w JOIN peer p ON p.step_key = w.worst_step
),
w AS (SELECT * FROM worst ORDER BY worst_drop_shown DESC, channel LIMIT 1),
l AS (
  SELECT dr.channel, dr.drop_rate FROM dr, w
  WHERE dr.step_key = w.worst_step AND dr.channel <> w.channel
  ORDER BY dr.drop_rate, dr.channel LIMIT 1
)
SELECT w.channel AS worst_channel, w.worst_step AS step, l.channel AS lowest_channel,
       w.worst_drop_shown / l.drop_rate AS ratio,
       w.channel || ' merchants abandon ' || w.worst_label || ' '
         || printf('%.1f', floor(w.worst_drop_shown / l.drop_rate * 10 + 0.5) / 10)
         || 'x more often than ' || l.channel || ' merchants.' AS text
FROM w, l
WHERE l.drop_rate > 0 AND w.worst_drop_shown / l.drop_rate >= 1.3
