-- Merchants and sales gained if the overall activation rate reached the 40% target.
WITH t AS (SELECT count(*) AS total, count_if(activated = 1) AS activated FROM onboarding_merchants)
SELECT CAST(total AS BIGINT) AS total,
       CAST(greatest(0, coalesce(floor((40.0 - activated / total * 100) / 100 * total + 0.5), 0)) AS BIGINT)
         AS opportunity_merchants,
       CAST(greatest(0, coalesce(floor((40.0 - activated / total * 100) / 100 * total + 0.5), 0)) * 350 AS BIGINT)
         AS opportunity_gmv
FROM t
