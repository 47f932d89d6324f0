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
SELECT 'customer_number' AS "column", count(customer_number) AS count, avg(CAST(customer_number AS DOUBLE)) AS mean, stddev_samp(CAST(customer_number AS DOUBLE)) AS std, CAST(min(customer_number) AS DOUBLE) AS min, quantile_cont(CAST(customer_number AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_number AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_number AS DOUBLE), 0.75) AS p75, CAST(max(customer_number) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'times_customer' AS "column", count(times_customer) AS count, avg(CAST(times_customer AS DOUBLE)) AS mean, stddev_samp(CAST(times_customer AS DOUBLE)) AS std, CAST(min(times_customer) AS DOUBLE) AS min, quantile_cont(CAST(times_customer AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(times_customer AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(times_customer AS DOUBLE), 0.75) AS p75, CAST(max(times_customer) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'tenure_months' AS "column", count(tenure_months) AS count, avg(CAST(tenure_months AS DOUBLE)) AS mean, stddev_samp(CAST(tenure_months AS DOUBLE)) AS std, CAST(min(tenure_months) AS DOUBLE) AS min, quantile_cont(CAST(tenure_months AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure_months AS DOUBLE), 0.75) AS p75, CAST(max(tenure_months) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'age' AS "column", count(age) AS count, avg(CAST(age AS DOUBLE)) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, CAST(max(age) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'has_feed_in' AS "column", count(has_feed_in) AS count, avg(CAST(has_feed_in AS DOUBLE)) AS mean, stddev_samp(CAST(has_feed_in AS DOUBLE)) AS std, CAST(min(has_feed_in) AS DOUBLE) AS min, quantile_cont(CAST(has_feed_in AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(has_feed_in AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(has_feed_in AS DOUBLE), 0.75) AS p75, CAST(max(has_feed_in) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'live_contacts' AS "column", count(live_contacts) AS count, avg(CAST(live_contacts AS DOUBLE)) AS mean, stddev_samp(CAST(live_contacts AS DOUBLE)) AS std, CAST(min(live_contacts) AS DOUBLE) AS min, quantile_cont(CAST(live_contacts AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(live_contacts AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(live_contacts AS DOUBLE), 0.75) AS p75, CAST(max(live_contacts) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'profile_filled' AS "column", count(profile_filled) AS count, avg(CAST(profile_filled AS DOUBLE)) AS mean, stddev_samp(CAST(profile_filled AS DOUBLE)) AS std, CAST(min(profile_filled) AS DOUBLE) AS min, quantile_cont(CAST(profile_filled AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(profile_filled AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(profile_filled AS DOUBLE), 0.75) AS p75, CAST(max(profile_filled) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'online_visits' AS "column", count(online_visits) AS count, avg(CAST(online_visits AS DOUBLE)) AS mean, stddev_samp(CAST(online_visits AS DOUBLE)) AS std, CAST(min(online_visits) AS DOUBLE) AS min, quantile_cont(CAST(online_visits AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(online_visits AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(online_visits AS DOUBLE), 0.75) AS p75, CAST(max(online_visits) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'consent' AS "column", count(consent) AS count, avg(CAST(consent AS DOUBLE)) AS mean, stddev_samp(CAST(consent AS DOUBLE)) AS std, CAST(min(consent) AS DOUBLE) AS min, quantile_cont(CAST(consent AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(consent AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(consent AS DOUBLE), 0.75) AS p75, CAST(max(consent) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'loyalty' AS "column", count(loyalty) AS count, avg(CAST(loyalty AS DOUBLE)) AS mean, stddev_samp(CAST(loyalty AS DOUBLE)) AS std, CAST(min(loyalty) AS DOUBLE) AS min, quantile_cont(CAST(loyalty AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(loyalty AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(loyalty AS DOUBLE), 0.75) AS p75, CAST(max(loyalty) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'orientation_score' AS "column", count(orientation_score) AS count, avg(CAST(orientation_score AS DOUBLE)) AS mean, stddev_samp(CAST(orientation_score AS DOUBLE)) AS std, CAST(min(orientation_score) AS DOUBLE) AS min, quantile_cont(CAST(orientation_score AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(orientation_score AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(orientation_score AS DOUBLE), 0.75) AS p75, CAST(max(orientation_score) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'days_to_sign' AS "column", count(days_to_sign) AS count, avg(CAST(days_to_sign AS DOUBLE)) AS mean, stddev_samp(CAST(days_to_sign AS DOUBLE)) AS std, CAST(min(days_to_sign) AS DOUBLE) AS min, quantile_cont(CAST(days_to_sign AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_to_sign AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(days_to_sign AS DOUBLE), 0.75) AS p75, CAST(max(days_to_sign) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_face_2_face' AS "column", count(channel_face_2_face) AS count, avg(CAST(channel_face_2_face AS DOUBLE)) AS mean, stddev_samp(CAST(channel_face_2_face AS DOUBLE)) AS std, CAST(min(channel_face_2_face) AS DOUBLE) AS min, quantile_cont(CAST(channel_face_2_face AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_face_2_face AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_face_2_face AS DOUBLE), 0.75) AS p75, CAST(max(channel_face_2_face) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_inbound' AS "column", count(channel_inbound) AS count, avg(CAST(channel_inbound AS DOUBLE)) AS mean, stddev_samp(CAST(channel_inbound AS DOUBLE)) AS std, CAST(min(channel_inbound) AS DOUBLE) AS min, quantile_cont(CAST(channel_inbound AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_inbound AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_inbound AS DOUBLE), 0.75) AS p75, CAST(max(channel_inbound) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_online' AS "column", count(channel_online) AS count, avg(CAST(channel_online AS DOUBLE)) AS mean, stddev_samp(CAST(channel_online AS DOUBLE)) AS std, CAST(min(channel_online) AS DOUBLE) AS min, quantile_cont(CAST(channel_online AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_online AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_online AS DOUBLE), 0.75) AS p75, CAST(max(channel_online) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_online_partners' AS "column", count(channel_online_partners) AS count, avg(CAST(channel_online_partners AS DOUBLE)) AS mean, stddev_samp(CAST(channel_online_partners AS DOUBLE)) AS std, CAST(min(channel_online_partners) AS DOUBLE) AS min, quantile_cont(CAST(channel_online_partners AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_online_partners AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_online_partners AS DOUBLE), 0.75) AS p75, CAST(max(channel_online_partners) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_outbound' AS "column", count(channel_outbound) AS count, avg(CAST(channel_outbound AS DOUBLE)) AS mean, stddev_samp(CAST(channel_outbound AS DOUBLE)) AS std, CAST(min(channel_outbound) AS DOUBLE) AS min, quantile_cont(CAST(channel_outbound AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_outbound AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_outbound AS DOUBLE), 0.75) AS p75, CAST(max(channel_outbound) AS DOUBLE) AS max FROM snap
UNION ALL
SELECT 'channel_retail' AS "column", count(channel_retail) AS count, avg(CAST(channel_retail AS DOUBLE)) AS mean, stddev_samp(CAST(channel_retail AS DOUBLE)) AS std, CAST(min(channel_retail) AS DOUBLE) AS min, quantile_cont(CAST(channel_retail AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(channel_retail AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(channel_retail AS DOUBLE), 0.75) AS p75, CAST(max(channel_retail) AS DOUBLE) AS max FROM snap
