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
  SELECT avg(CAST(times_customer AS DOUBLE)) AS m_times_customer, stddev_pop(coalesce(CAST(times_customer AS DOUBLE), (SELECT avg(CAST(times_customer AS DOUBLE)) FROM snap))) AS s_times_customer,
         avg(CAST(tenure_months AS DOUBLE)) AS m_tenure_months, stddev_pop(coalesce(CAST(tenure_months AS DOUBLE), (SELECT avg(CAST(tenure_months AS DOUBLE)) FROM snap))) AS s_tenure_months,
         avg(CAST(age AS DOUBLE)) AS m_age, stddev_pop(coalesce(CAST(age AS DOUBLE), (SELECT avg(CAST(age AS DOUBLE)) FROM snap))) AS s_age,
         avg(CAST(has_feed_in AS DOUBLE)) AS m_has_feed_in, stddev_pop(coalesce(CAST(has_feed_in AS DOUBLE), (SELECT avg(CAST(has_feed_in AS DOUBLE)) FROM snap))) AS s_has_feed_in,
         avg(CAST(live_contacts AS DOUBLE)) AS m_live_contacts, stddev_pop(coalesce(CAST(live_contacts AS DOUBLE), (SELECT avg(CAST(live_contacts AS DOUBLE)) FROM snap))) AS s_live_contacts,
         avg(CAST(profile_filled AS DOUBLE)) AS m_profile_filled, stddev_pop(coalesce(CAST(profile_filled AS DOUBLE), (SELECT avg(CAST(profile_filled AS DOUBLE)) FROM snap))) AS s_profile_filled,
         avg(CAST(online_visits AS DOUBLE)) AS m_online_visits, stddev_pop(coalesce(CAST(online_visits AS DOUBLE), (SELECT avg(CAST(online_visits AS DOUBLE)) FROM snap))) AS s_online_visits,
         avg(CAST(consent AS DOUBLE)) AS m_consent, stddev_pop(coalesce(CAST(consent AS DOUBLE), (SELECT avg(CAST(consent AS DOUBLE)) FROM snap))) AS s_consent,
         avg(CAST(loyalty AS DOUBLE)) AS m_loyalty, stddev_pop(coalesce(CAST(loyalty AS DOUBLE), (SELECT avg(CAST(loyalty AS DOUBLE)) FROM snap))) AS s_loyalty,
         avg(CAST(orientation_score AS DOUBLE)) AS m_orientation_score, stddev_pop(coalesce(CAST(orientation_score AS DOUBLE), (SELECT avg(CAST(orientation_score AS DOUBLE)) FROM snap))) AS s_orientation_score,
         avg(CAST(days_to_sign AS DOUBLE)) AS m_days_to_sign, stddev_pop(coalesce(CAST(days_to_sign AS DOUBLE), (SELECT avg(CAST(days_to_sign AS DOUBLE)) FROM snap))) AS s_days_to_sign,
         avg(CAST(channel_face_2_face AS DOUBLE)) AS m_channel_face_2_face, stddev_pop(coalesce(CAST(channel_face_2_face AS DOUBLE), (SELECT avg(CAST(channel_face_2_face AS DOUBLE)) FROM snap))) AS s_channel_face_2_face,
         avg(CAST(channel_inbound AS DOUBLE)) AS m_channel_inbound, stddev_pop(coalesce(CAST(channel_inbound AS DOUBLE), (SELECT avg(CAST(channel_inbound AS DOUBLE)) FROM snap))) AS s_channel_inbound,
         avg(CAST(channel_online AS DOUBLE)) AS m_channel_online, stddev_pop(coalesce(CAST(channel_online AS DOUBLE), (SELECT avg(CAST(channel_online AS DOUBLE)) FROM snap))) AS s_channel_online,
         avg(CAST(channel_online_partners AS DOUBLE)) AS m_channel_online_partners, stddev_pop(coalesce(CAST(channel_online_partners AS DOUBLE), (SELECT avg(CAST(channel_online_partners AS DOUBLE)) FROM snap))) AS s_channel_online_partners,
         avg(CAST(channel_outbound AS DOUBLE)) AS m_channel_outbound, stddev_pop(coalesce(CAST(channel_outbound AS DOUBLE), (SELECT avg(CAST(channel_outbound AS DOUBLE)) FROM snap))) AS s_channel_outbound,
         avg(CAST(channel_retail AS DOUBLE)) AS m_channel_retail, stddev_pop(coalesce(CAST(channel_retail AS DOUBLE), (SELECT avg(CAST(channel_retail AS DOUBLE)) FROM snap))) AS s_channel_retail
  FROM snap
), z AS (
  SELECT customer_number, brand_id,
       CASE WHEN s_times_customer > 0 THEN (coalesce(CAST(times_customer AS DOUBLE), m_times_customer) - m_times_customer) / s_times_customer ELSE 0.0 END AS z_times_customer,
       CASE WHEN s_tenure_months > 0 THEN (coalesce(CAST(tenure_months AS DOUBLE), m_tenure_months) - m_tenure_months) / s_tenure_months ELSE 0.0 END AS z_tenure_months,
       CASE WHEN s_age > 0 THEN (coalesce(CAST(age AS DOUBLE), m_age) - m_age) / s_age ELSE 0.0 END AS z_age,
       CASE WHEN s_has_feed_in > 0 THEN (coalesce(CAST(has_feed_in AS DOUBLE), m_has_feed_in) - m_has_feed_in) / s_has_feed_in ELSE 0.0 END AS z_has_feed_in,
       CASE WHEN s_live_contacts > 0 THEN (coalesce(CAST(live_contacts AS DOUBLE), m_live_contacts) - m_live_contacts) / s_live_contacts ELSE 0.0 END AS z_live_contacts,
       CASE WHEN s_profile_filled > 0 THEN (coalesce(CAST(profile_filled AS DOUBLE), m_profile_filled) - m_profile_filled) / s_profile_filled ELSE 0.0 END AS z_profile_filled,
       CASE WHEN s_online_visits > 0 THEN (coalesce(CAST(online_visits AS DOUBLE), m_online_visits) - m_online_visits) / s_online_visits ELSE 0.0 END AS z_online_visits,
       CASE WHEN s_consent > 0 THEN (coalesce(CAST(consent AS DOUBLE), m_consent) - m_consent) / s_consent ELSE 0.0 END AS z_consent,
       CASE WHEN s_loyalty > 0 THEN (coalesce(CAST(loyalty AS DOUBLE), m_loyalty) - m_loyalty) / s_loyalty ELSE 0.0 END AS z_loyalty,
       CASE WHEN s_orientation_score > 0 THEN (coalesce(CAST(orientation_score AS DOUBLE), m_orientation_score) - m_orientation_score) / s_orientation_score ELSE 0.0 END AS z_orientation_score,
       CASE WHEN s_days_to_sign > 0 THEN (coalesce(CAST(days_to_sign AS DOUBLE), m_days_to_sign) - m_days_to_sign) / s_days_to_sign ELSE 0.0 END AS z_days_to_sign,
       CASE WHEN s_channel_face_2_face > 0 THEN (coalesce(CAST(channel_face_2_face AS DOUBLE), m_channel_face_2_face) - m_channel_face_2_face) / s_channel_face_2_face ELSE 0.0 END AS z_channel_face_2_face,
       CASE WHEN s_channel_inbound > 0 THEN (coalesce(CAST(channel_inbound AS DOUBLE), m_channel_inbound) - m_channel_inbound) / s_channel_inbound ELSE 0.0 END AS z_channel_inbound,
       CASE WHEN s_channel_online > 0 THEN (coalesce(CAST(channel_online AS DOUBLE), m_channel_online) - m_channel_online) / s_channel_online ELSE 0.0 END AS z_channel_online,
       CASE WHEN s_channel_online_partners > 0 THEN (coalesce(CAST(channel_online_partners AS DOUBLE), m_channel_online_partners) - m_channel_online_partners) / s_channel_online_partners ELSE 0.0 END AS z_channel_online_partners,
       CASE WHEN s_channel_outbound > 0 THEN (coalesce(CAST(channel_outbound AS DOUBLE), m_channel_outbound) - m_channel_outbound) / s_channel_outbound ELSE 0.0 END AS z_channel_outbound,
       CASE WHEN s_channel_retail > 0 THEN (coalesce(CAST(channel_retail AS DOUBLE), m_channel_retail) - m_channel_retail) / s_channel_retail ELSE 0.0 END AS z_channel_retail
  FROM snap, st
)
SELECT 'z_times_customer' AS feature, avg(z_times_customer) AS mean, stddev_samp(z_times_customer) AS std FROM z
UNION ALL
SELECT 'z_tenure_months' AS feature, avg(z_tenure_months) AS mean, stddev_samp(z_tenure_months) AS std FROM z
UNION ALL
SELECT 'z_age' AS feature, avg(z_age) AS mean, stddev_samp(z_age) AS std FROM z
UNION ALL
SELECT 'z_has_feed_in' AS feature, avg(z_has_feed_in) AS mean, stddev_samp(z_has_feed_in) AS std FROM z
UNION ALL
SELECT 'z_live_contacts' AS feature, avg(z_live_contacts) AS mean, stddev_samp(z_live_contacts) AS std FROM z
UNION ALL
SELECT 'z_profile_filled' AS feature, avg(z_profile_filled) AS mean, stddev_samp(z_profile_filled) AS std FROM z
UNION ALL
SELECT 'z_online_visits' AS feature, avg(z_online_visits) AS mean, stddev_samp(z_online_visits) AS std FROM z
UNION ALL
SELECT 'z_consent' AS feature, avg(z_consent) AS mean, stddev_samp(z_consent) AS std FROM z
UNION ALL
SELECT 'z_loyalty' AS feature, avg(z_loyalty) AS mean, stddev_samp(z_loyalty) AS std FROM z
UNION ALL
SELECT 'z_orientation_score' AS feature, avg(z_orientation_score) AS mean, stddev_samp(z_orientation_score) AS std FROM z
UNION ALL
SELECT 'z_days_to_sign' AS feature, avg(z_days_to_sign) AS mean, stddev_samp(z_days_to_sign) AS std FROM z
UNION ALL
SELECT 'z_channel_face_2_face' AS feature, avg(z_channel_face_2_face) AS mean, stddev_samp(z_channel_face_2_face) AS std FROM z
UNION ALL
SELECT 'z_channel_inbound' AS feature, avg(z_channel_inbound) AS mean, stddev_samp(z_channel_inbound) AS std FROM z
UNION ALL
SELECT 'z_channel_online' AS feature, avg(z_channel_online) AS mean, stddev_samp(z_channel_online) AS std FROM z
UNION ALL
SELECT 'z_channel_online_partners' AS feature, avg(z_channel_online_partners) AS mean, stddev_samp(z_channel_online_partners) AS std FROM z
UNION ALL
SELECT 'z_channel_outbound' AS feature, avg(z_channel_outbound) AS mean, stddev_samp(z_channel_outbound) AS std FROM z
UNION ALL
SELECT 'z_channel_retail' AS feature, avg(z_channel_retail) AS mean, stddev_samp(z_channel_retail) AS std FROM z
