WITH p AS (SELECT DISTINCT customer_number, brand_id FROM retention_base_prior WHERE brand_id IN (SELECT brand_id FROM brands)),
c AS (SELECT DISTINCT customer_number, brand_id FROM retention_base WHERE brand_id IN (SELECT brand_id FROM brands)),
k AS (
  SELECT coalesce(p.brand_id, c.brand_id) AS brand_id, p.customer_number IS NOT NULL AS in_p, c.customer_number IS NOT NULL AS in_c
  FROM p FULL JOIN c ON p.customer_number = c.customer_number AND p.brand_id = c.brand_id
), agg AS (
  SELECT brand_id, count_if(in_p) AS prior_keys, count_if(in_c) AS current_keys, count_if(in_p AND in_c) AS kept,
         count_if(in_c AND NOT in_p) AS gained, count_if(in_p AND NOT in_c) AS lost
  FROM k GROUP BY brand_id
)
SELECT b.brand_id, b.brand_name, coalesce(prior_keys, 0) AS prior_keys, coalesce(current_keys, 0) AS current_keys,
       coalesce(kept, 0) AS kept, coalesce(gained, 0) AS gained, coalesce(lost, 0) AS lost,
       CASE WHEN coalesce(prior_keys, 0) > 0 THEN lost / prior_keys END AS churn_rate
FROM brands b LEFT JOIN agg USING (brand_id)
