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
enriched AS (
  SELECT l.*, r.channel, r.household_id, r.edm_prov, r.edm_hh_4geotyp, r.edm_hh_lvnsfs2, r.edm_hh_koopkr, r.edm_hh_opleid2, r.edm_hh_functie, r.edm_hh_wontyp2, r.edm_hh_won_eig, r.edm_hh_zp_aanw, r.edm_hh_mbewust, r.edm_hh_e_type, r.edm_hh_bs_srt, r.edm_hh_b_spaar, r.edm_hh_risavrs, r.edm_hh_fintype, r.account_note, r.loaded_at
  FROM snap l
  JOIN retention_base r ON l.customer_number = r.customer_number AND l.brand_id = r.brand_id
)
SELECT feature, level, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) AS INTEGER) AS rank FROM (
  SELECT 'edm_prov' AS feature, edm_prov AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_prov IS NOT NULL GROUP BY edm_prov
  UNION ALL
  SELECT 'edm_hh_4geotyp' AS feature, edm_hh_4geotyp AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_4geotyp IS NOT NULL GROUP BY edm_hh_4geotyp
  UNION ALL
  SELECT 'edm_hh_lvnsfs2' AS feature, edm_hh_lvnsfs2 AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_lvnsfs2 IS NOT NULL GROUP BY edm_hh_lvnsfs2
  UNION ALL
  SELECT 'edm_hh_opleid2' AS feature, edm_hh_opleid2 AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_opleid2 IS NOT NULL GROUP BY edm_hh_opleid2
  UNION ALL
  SELECT 'edm_hh_functie' AS feature, edm_hh_functie AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_functie IS NOT NULL GROUP BY edm_hh_functie
  UNION ALL
  SELECT 'edm_hh_wontyp2' AS feature, edm_hh_wontyp2 AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_wontyp2 IS NOT NULL GROUP BY edm_hh_wontyp2
  UNION ALL
  SELECT 'edm_hh_won_eig' AS feature, edm_hh_won_eig AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_won_eig IS NOT NULL GROUP BY edm_hh_won_eig
  UNION ALL
  SELECT 'edm_hh_zp_aanw' AS feature, edm_hh_zp_aanw AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_zp_aanw IS NOT NULL GROUP BY edm_hh_zp_aanw
  UNION ALL
  SELECT 'edm_hh_e_type' AS feature, edm_hh_e_type AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_e_type IS NOT NULL GROUP BY edm_hh_e_type
  UNION ALL
  SELECT 'edm_hh_bs_srt' AS feature, edm_hh_bs_srt AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_bs_srt IS NOT NULL GROUP BY edm_hh_bs_srt
  UNION ALL
  SELECT 'edm_hh_fintype' AS feature, edm_hh_fintype AS level, count(*) AS n FROM enriched WHERE brand_id = '040' AND edm_hh_fintype IS NOT NULL GROUP BY edm_hh_fintype
)
