WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_number, brand_id ORDER BY loaded_at DESC) AS rn
                 FROM retention_base_prior) WHERE rn = 1
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_number, brand_id ORDER BY loaded_at DESC) AS rn
                 FROM retention_base) WHERE rn = 1
), j AS (
  SELECT coalesce(c.customer_number, p.customer_number) AS customer_number,
         coalesce(c.brand_id, p.brand_id) AS brand_id,
         p.customer_number IS NOT NULL AS in_p, c.customer_number IS NOT NULL AS in_c,
         list_filter([
      CASE WHEN p.times_customer IS DISTINCT FROM c.times_customer THEN 'times_customer' END,
      CASE WHEN p.tenure_months IS DISTINCT FROM c.tenure_months THEN 'tenure_months' END,
      CASE WHEN p.channel IS DISTINCT FROM c.channel THEN 'channel' END,
      CASE WHEN p.age IS DISTINCT FROM c.age THEN 'age' END,
      CASE WHEN p.has_feed_in IS DISTINCT FROM c.has_feed_in THEN 'has_feed_in' END,
      CASE WHEN p.live_contacts IS DISTINCT FROM c.live_contacts THEN 'live_contacts' END,
      CASE WHEN p.profile_filled IS DISTINCT FROM c.profile_filled THEN 'profile_filled' END,
      CASE WHEN p.online_visits IS DISTINCT FROM c.online_visits THEN 'online_visits' END,
      CASE WHEN p.consent IS DISTINCT FROM c.consent THEN 'consent' END,
      CASE WHEN p.loyalty IS DISTINCT FROM c.loyalty THEN 'loyalty' END,
      CASE WHEN p.orientation_score IS DISTINCT FROM c.orientation_score THEN 'orientation_score' END,
      CASE WHEN p.days_to_sign IS DISTINCT FROM c.days_to_sign THEN 'days_to_sign' END
         ], lambda x: x IS NOT NULL) AS diffs,
         c.tenure_months - p.tenure_months AS tenure_delta
  FROM p FULL JOIN c ON p.customer_number = c.customer_number AND p.brand_id = c.brand_id
)
SELECT customer_number, brand_id,
       CASE WHEN NOT in_p THEN 'new' WHEN NOT in_c THEN 'left' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN in_p AND in_c THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
       CASE WHEN in_p AND in_c THEN tenure_delta END AS tenure_delta
FROM j
