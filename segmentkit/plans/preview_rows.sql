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
SELECT row_number() OVER (ORDER BY customer_number ASC NULLS FIRST, brand_id ASC NULLS FIRST, tenure_months ASC NULLS FIRST, times_customer ASC NULLS FIRST, age ASC NULLS FIRST, has_feed_in ASC NULLS FIRST, live_contacts ASC NULLS FIRST, profile_filled ASC NULLS FIRST, online_visits ASC NULLS FIRST, consent ASC NULLS FIRST, loyalty ASC NULLS FIRST, orientation_score ASC NULLS FIRST, days_to_sign ASC NULLS FIRST, channel_face_2_face ASC NULLS FIRST, channel_inbound ASC NULLS FIRST, channel_online ASC NULLS FIRST, channel_online_partners ASC NULLS FIRST, channel_outbound ASC NULLS FIRST, channel_retail ASC NULLS FIRST) AS pos, * FROM snap ORDER BY pos LIMIT 5
