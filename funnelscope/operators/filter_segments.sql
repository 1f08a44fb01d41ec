-- Rows of the selected channels whose device is Mobile or missing (other dimensions unfiltered).
SELECT * FROM onboarding_merchants
WHERE channel IN ('Paid Social', 'Search Ads', 'Organic') AND (device IS NULL OR device IN ('Mobile'))
