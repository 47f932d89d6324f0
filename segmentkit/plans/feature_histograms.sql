WITH pre AS (
  SELECT customer_number, brand_id,
         CAST(tenure_months AS DOUBLE) AS tenure_months,
         times_customer,
         CAST(age AS DOUBLE) AS age,
         has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty,
         CASE WHEN regexp_full_match(regexp_replace(orientation_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(orientation_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS orientation_score,
         CAST(days_to_sign AS DOUBLE) AS days_to_sign,
         CAST(coalesce(channel = 'Face 2 Face', false) AS INTEGER) AS channel_face_2_face,
         CAST(coalesce(channel = 'Inbound', false) AS INTEGER) AS channel_inbound,
         CAST(coalesce(channel = 'Online', false) AS INTEGER) AS channel_online,
         CAST(coalesce(channel = 'Online Partners', false) AS INTEGER) AS channel_online_partners,
         CAST(coalesce(channel = 'Outbound', false) AS INTEGER) AS channel_outbound,
         CAST(coalesce(channel = 'Retail', false) AS INTEGER) AS channel_retail
  FROM retention_base
),
snap AS (
  SELECT customer_number, brand_id, tenure_months, times_customer,
         coalesce(age, (SELECT avg(age) FROM pre)) AS age,
         has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty,
         orientation_score, days_to_sign,
         channel_face_2_face, channel_inbound, channel_online, channel_online_partners,
         channel_outbound, channel_retail
  FROM pre
),
st AS (
  SELECT 'times_customer' AS "column", count(times_customer) AS n, count_if(times_customer = 0) + count_if(times_customer = 1) AS n01, CAST(min(times_customer) AS DOUBLE) AS lo, CAST(max(times_customer) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'tenure_months' AS "column", count(tenure_months) AS n, count_if(tenure_months = 0) + count_if(tenure_months = 1) AS n01, CAST(min(tenure_months) AS DOUBLE) AS lo, CAST(max(tenure_months) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'age' AS "column", count(age) AS n, count_if(age = 0) + count_if(age = 1) AS n01, CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'has_feed_in' AS "column", count(has_feed_in) AS n, count_if(has_feed_in = 0) + count_if(has_feed_in = 1) AS n01, CAST(min(has_feed_in) AS DOUBLE) AS lo, CAST(max(has_feed_in) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'live_contacts' AS "column", count(live_contacts) AS n, count_if(live_contacts = 0) + count_if(live_contacts = 1) AS n01, CAST(min(live_contacts) AS DOUBLE) AS lo, CAST(max(live_contacts) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'profile_filled' AS "column", count(profile_filled) AS n, count_if(profile_filled = 0) + count_if(profile_filled = 1) AS n01, CAST(min(profile_filled) AS DOUBLE) AS lo, CAST(max(profile_filled) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'online_visits' AS "column", count(online_visits) AS n, count_if(online_visits = 0) + count_if(online_visits = 1) AS n01, CAST(min(online_visits) AS DOUBLE) AS lo, CAST(max(online_visits) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'consent' AS "column", count(consent) AS n, count_if(consent = 0) + count_if(consent = 1) AS n01, CAST(min(consent) AS DOUBLE) AS lo, CAST(max(consent) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'loyalty' AS "column", count(loyalty) AS n, count_if(loyalty = 0) + count_if(loyalty = 1) AS n01, CAST(min(loyalty) AS DOUBLE) AS lo, CAST(max(loyalty) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'orientation_score' AS "column", count(orientation_score) AS n, count_if(orientation_score = 0) + count_if(orientation_score = 1) AS n01, CAST(min(orientation_score) AS DOUBLE) AS lo, CAST(max(orientation_score) AS DOUBLE) AS hi FROM snap
  UNION ALL
  SELECT 'days_to_sign' AS "column", count(days_to_sign) AS n, count_if(days_to_sign = 0) + count_if(days_to_sign = 1) AS n01, CAST(min(days_to_sign) AS DOUBLE) AS lo, CAST(max(days_to_sign) AS DOUBLE) AS hi FROM snap
), edges AS (
  SELECT "column", CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
  FROM st WHERE n > 0 AND NOT (n01 = n)
), vals AS (
  SELECT 'times_customer' AS "column", CAST(times_customer AS DOUBLE) AS x FROM snap WHERE times_customer IS NOT NULL
  UNION ALL
  SELECT 'tenure_months' AS "column", CAST(tenure_months AS DOUBLE) AS x FROM snap WHERE tenure_months IS NOT NULL
  UNION ALL
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS x FROM snap WHERE age IS NOT NULL
  UNION ALL
  SELECT 'has_feed_in' AS "column", CAST(has_feed_in AS DOUBLE) AS x FROM snap WHERE has_feed_in IS NOT NULL
  UNION ALL
  SELECT 'live_contacts' AS "column", CAST(live_contacts AS DOUBLE) AS x FROM snap WHERE live_contacts IS NOT NULL
  UNION ALL
  SELECT 'profile_filled' AS "column", CAST(profile_filled AS DOUBLE) AS x FROM snap WHERE profile_filled IS NOT NULL
  UNION ALL
  SELECT 'online_visits' AS "column", CAST(online_visits AS DOUBLE) AS x FROM snap WHERE online_visits IS NOT NULL
  UNION ALL
  SELECT 'consent' AS "column", CAST(consent AS DOUBLE) AS x FROM snap WHERE consent IS NOT NULL
  UNION ALL
  SELECT 'loyalty' AS "column", CAST(loyalty AS DOUBLE) AS x FROM snap WHERE loyalty IS NOT NULL
  UNION ALL
  SELECT 'orientation_score' AS "column", CAST(orientation_score AS DOUBLE) AS x FROM snap WHERE orientation_score IS NOT NULL
  UNION ALL
  SELECT 'days_to_sign' AS "column", CAST(days_to_sign AS DOUBLE) AS x FROM snap WHERE days_to_sign IS NOT NULL
), binned AS (
  SELECT v."column", CAST(least(floor((v.x - e.lo) * 20 / (e.hi - e.lo)), 19) AS INTEGER) AS bin
  FROM vals v JOIN edges e USING ("column")
), grid AS (
  SELECT "column", lo, hi, CAST(b AS INTEGER) AS bin FROM edges, range(20) t(b)
)
SELECT g."column", g.bin, g.lo + g.bin * (g.hi - g.lo) / 20 AS bin_lo, g.lo + (g.bin + 1) * (g.hi - g.lo) / 20 AS bin_hi,
       count(b.bin) AS n
FROM grid g LEFT JOIN binned b ON b."column" = g."column" AND b.bin = g.bin
GROUP BY g."column", g.bin, g.lo, g.hi
