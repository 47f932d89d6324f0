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
v AS (
  SELECT 'times_customer' AS "column", CAST(times_customer AS DOUBLE) AS value FROM snap WHERE times_customer IS NOT NULL
  UNION
  SELECT 'tenure_months' AS "column", CAST(tenure_months AS DOUBLE) AS value FROM snap WHERE tenure_months IS NOT NULL
  UNION
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS value FROM snap WHERE age IS NOT NULL
  UNION
  SELECT 'has_feed_in' AS "column", CAST(has_feed_in AS DOUBLE) AS value FROM snap WHERE has_feed_in IS NOT NULL
  UNION
  SELECT 'live_contacts' AS "column", CAST(live_contacts AS DOUBLE) AS value FROM snap WHERE live_contacts IS NOT NULL
  UNION
  SELECT 'profile_filled' AS "column", CAST(profile_filled AS DOUBLE) AS value FROM snap WHERE profile_filled IS NOT NULL
  UNION
  SELECT 'online_visits' AS "column", CAST(online_visits AS DOUBLE) AS value FROM snap WHERE online_visits IS NOT NULL
  UNION
  SELECT 'consent' AS "column", CAST(consent AS DOUBLE) AS value FROM snap WHERE consent IS NOT NULL
  UNION
  SELECT 'loyalty' AS "column", CAST(loyalty AS DOUBLE) AS value FROM snap WHERE loyalty IS NOT NULL
  UNION
  SELECT 'orientation_score' AS "column", CAST(orientation_score AS DOUBLE) AS value FROM snap WHERE orientation_score IS NOT NULL
  UNION
  SELECT 'days_to_sign' AS "column", CAST(days_to_sign AS DOUBLE) AS value FROM snap WHERE days_to_sign IS NOT NULL
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) AS INTEGER) AS rank FROM v
