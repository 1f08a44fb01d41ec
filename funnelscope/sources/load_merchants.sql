-- The default (CSV) merchant source: the canonical merchant table.
SELECT user_id, channel, business_type, seller_type, device, cohort_week, steps_completed, dropped_at_step,
       activated = 1 AS activated, CAST(days_to_activate AS DOUBLE) AS days_to_activate
FROM onboarding_merchants
