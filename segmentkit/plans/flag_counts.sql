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
SELECT "column", zeros, ones FROM (
SELECT 'times_customer' AS "column", count_if(times_customer = 0) AS zeros, count_if(times_customer = 1) AS ones, count(times_customer) AS n FROM snap
UNION ALL
SELECT 'tenure_months' AS "column", count_if(tenure_months = 0) AS zeros, count_if(tenure_months = 1) AS ones, count(tenure_months) AS n FROM snap
UNION ALL
SELECT 'age' AS "column", count_if(age = 0) AS zeros, count_if(age = 1) AS ones, count(age) AS n FROM snap
UNION ALL
SELECT 'has_feed_in' AS "column", count_if(has_feed_in = 0) AS zeros, count_if(has_feed_in = 1) AS ones, count(has_feed_in) AS n FROM snap
UNION ALL
SELECT 'live_contacts' AS "column", count_if(live_contacts = 0) AS zeros, count_if(live_contacts = 1) AS ones, count(live_contacts) AS n FROM snap
UNION ALL
SELECT 'profile_filled' AS "column", count_if(profile_filled = 0) AS zeros, count_if(profile_filled = 1) AS ones, count(profile_filled) AS n FROM snap
UNION ALL
SELECT 'online_visits' AS "column", count_if(online_visits = 0) AS zeros, count_if(online_visits = 1) AS ones, count(online_visits) AS n FROM snap
UNION ALL
SELECT 'consent' AS "column", count_if(consent = 0) AS zeros, count_if(consent = 1) AS ones, count(consent) AS n FROM snap
UNION ALL
SELECT 'loyalty' AS "column", count_if(loyalty = 0) AS zeros, count_if(loyalty = 1) AS ones, count(loyalty) AS n FROM snap
UNION ALL
SELECT 'orientation_score' AS "column", count_if(orientation_score = 0) AS zeros, count_if(orientation_score = 1) AS ones, count(orientation_score) AS n FROM snap
UNION ALL
SELECT 'days_to_sign' AS "column", count_if(days_to_sign = 0) AS zeros, count_if(days_to_sign = 1) AS ones, count(days_to_sign) AS n FROM snap
UNION ALL
SELECT 'channel_face_2_face' AS "column", count_if(channel_face_2_face = 0) AS zeros, count_if(channel_face_2_face = 1) AS ones, count(channel_face_2_face) AS n FROM snap
UNION ALL
SELECT 'channel_inbound' AS "column", count_if(channel_inbound = 0) AS zeros, count_if(channel_inbound = 1) AS ones, count(channel_inbound) AS n FROM snap
UNION ALL
SELECT 'channel_online' AS "column", count_if(channel_online = 0) AS zeros, count_if(channel_online = 1) AS ones, count(channel_online) AS n FROM snap
UNION ALL
SELECT 'channel_online_partners' AS "column", count_if(channel_online_partners = 0) AS zeros, count_if(channel_online_partners = 1) AS ones, count(channel_online_partners) AS n FROM snap
UNION ALL
SELECT 'channel_outbound' AS "column", count_if(channel_outbound = 0) AS zeros, count_if(channel_outbound = 1) AS ones, count(channel_outbound) AS n FROM snap
UNION ALL
SELECT 'channel_retail' AS "column", count_if(channel_retail = 0) AS zeros, count_if(channel_retail = 1) AS ones, count(channel_retail) AS n FROM snap
) WHERE n > 0 AND zeros + ones = n
