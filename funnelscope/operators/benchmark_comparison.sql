-- Each channel's rate (halves up) beside the merchant-weighted company average, target and industry.
SELECT channel, floor(count_if(activated = 1) / count(*) * 1000 + 0.5) / 10 AS rate,
       (SELECT count_if(activated = 1) / count(*) * 100 FROM onboarding_merchants) AS company_average,
       40.0 AS target, 35.0 AS industry
FROM onboarding_merchants GROUP BY channel
