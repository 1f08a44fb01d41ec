-- Per channel: percent of all rows whose seller type mentions "first" (NULL without seller types).
SELECT channel,
       CASE WHEN bool_or(seller_type IS NOT NULL AND seller_type <> '')
            THEN CAST(count_if(contains(lower(seller_type), 'first')) AS BIGINT) END AS first_time_rows,
       CASE WHEN bool_or(seller_type IS NOT NULL AND seller_type <> '')
            THEN CAST(floor(count_if(contains(lower(seller_type), 'first')) / count(*) * 100 + 0.5) AS BIGINT) END
         AS first_time_pct
FROM onboarding_merchants GROUP BY channel
