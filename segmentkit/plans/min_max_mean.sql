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
)
SELECT 'times_customer' AS feature, CAST(min(times_customer) AS DOUBLE) AS min, CAST(max(times_customer) AS DOUBLE) AS max, avg(CAST(times_customer AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'tenure_months' AS feature, CAST(min(tenure_months) AS DOUBLE) AS min, CAST(max(tenure_months) AS DOUBLE) AS max, avg(CAST(tenure_months AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'age' AS feature, CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max, avg(CAST(age AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'has_feed_in' AS feature, CAST(min(has_feed_in) AS DOUBLE) AS min, CAST(max(has_feed_in) AS DOUBLE) AS max, avg(CAST(has_feed_in AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'live_contacts' AS feature, CAST(min(live_contacts) AS DOUBLE) AS min, CAST(max(live_contacts) AS DOUBLE) AS max, avg(CAST(live_contacts AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'profile_filled' AS feature, CAST(min(profile_filled) AS DOUBLE) AS min, CAST(max(profile_filled) AS DOUBLE) AS max, avg(CAST(profile_filled AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'online_visits' AS feature, CAST(min(online_visits) AS DOUBLE) AS min, CAST(max(online_visits) AS DOUBLE) AS max, avg(CAST(online_visits AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'consent' AS feature, CAST(min(consent) AS DOUBLE) AS min, CAST(max(consent) AS DOUBLE) AS max, avg(CAST(consent AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'loyalty' AS feature, CAST(min(loyalty) AS DOUBLE) AS min, CAST(max(loyalty) AS DOUBLE) AS max, avg(CAST(loyalty AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'orientation_score' AS feature, CAST(min(orientation_score) AS DOUBLE) AS min, CAST(max(orientation_score) AS DOUBLE) AS max, avg(CAST(orientation_score AS DOUBLE)) AS mean FROM snap
UNION ALL
SELECT 'days_to_sign' AS feature, CAST(min(days_to_sign) AS DOUBLE) AS min, CAST(max(days_to_sign) AS DOUBLE) AS max, avg(CAST(days_to_sign AS DOUBLE)) AS mean FROM snap
