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
q AS (
  SELECT quantile_cont(tenure_months, [0.25, 0.5]) AS qt,
         quantile_cont(days_to_sign, [0.25, 0.5]) AS qd
  FROM snap
), banded AS (
  SELECT snap.*,
         CASE WHEN tenure_months IS NULL THEN 'Geen klant'
              WHEN tenure_months <= qt[1] THEN 'Net klant'
              WHEN tenure_months <= qt[2] THEN 'Medium lang klant'
              ELSE 'Heel lang klant' END AS tenure_band,
         CASE WHEN days_to_sign IS NULL THEN 'Niet getekend?'
              WHEN days_to_sign <= qd[1] THEN 'Vroeg getekend'
              WHEN days_to_sign <= qd[2] THEN 'Gemiddeld getekend'
              ELSE 'Laat getekend' END AS signing_band
  FROM snap, q
)
SELECT 'tenure' AS band, tenure_band AS label, count(*) AS n FROM banded GROUP BY tenure_band
UNION ALL
SELECT 'signing' AS band, signing_band AS label, count(*) AS n FROM banded GROUP BY signing_band
