-- Upload lines with at least one non-empty content cell, unchanged.
SELECT * FROM merchant_uploads WHERE (channel IS NOT NULL AND channel <> '') OR (utm_source IS NOT NULL AND utm_source <> '') OR (acquisition_channel IS NOT NULL AND acquisition_channel <> '') OR (business_type IS NOT NULL AND business_type <> '') OR (vertical IS NOT NULL AND vertical <> '') OR (seller_type IS NOT NULL AND seller_type <> '') OR (merchant_size IS NOT NULL AND merchant_size <> '') OR (device IS NOT NULL AND device <> '') OR (platform IS NOT NULL AND platform <> '') OR (cohort_week IS NOT NULL AND cohort_week <> '') OR (signup_date IS NOT NULL AND signup_date <> '') OR (week IS NOT NULL AND week <> '') OR (steps_completed IS NOT NULL AND steps_completed <> '') OR (funnel_step_count IS NOT NULL AND funnel_step_count <> '') OR (dropped_at_step IS NOT NULL AND dropped_at_step <> '') OR (last_step_before_drop IS NOT NULL AND last_step_before_drop <> '') OR (activated IS NOT NULL AND activated <> '') OR (launched IS NOT NULL AND launched <> '') OR (days_to_activate IS NOT NULL AND days_to_activate <> '') OR (time_to_activate IS NOT NULL AND time_to_activate <> '') OR (notes IS NOT NULL AND notes <> '')
