-- Per channel: largest fall between consecutive rounded funnel percents (earliest step wins).
WITH p AS (
  SELECT m.channel, f.step_order, f.step_key,
         round_even(count_if(m.steps_completed >= f.step_order) / count(*) * 100 * 10, 0) / 10 AS pct
  FROM onboarding_merchants m CROSS JOIN funnel_steps f
  GROUP BY ALL
), pts AS (
  SELECT cur.channel, cur.step_order, cur.step_key, prev.pct - cur.pct AS points
  FROM p cur JOIN p prev ON prev.channel = cur.channel AND prev.step_order = cur.step_order - 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY points DESC, step_order) AS rk FROM pts
)
SELECT channel, step_key AS biggest_drop_step, round_even(points * 10, 0) / 10 AS drop_percentage
FROM ranked WHERE rk = 1
