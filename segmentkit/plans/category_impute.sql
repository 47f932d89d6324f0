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
SELECT customer_number, brand_id, loaded_at,
         coalesce(CAST(edm_prov AS VARCHAR), 'Onbekend') AS edm_prov,
         coalesce(CAST(edm_hh_4geotyp AS VARCHAR), 'Onbekend') AS edm_hh_4geotyp,
         coalesce(CAST(edm_hh_lvnsfs2 AS VARCHAR), 'Onbekend') AS edm_hh_lvnsfs2,
         coalesce(CAST(edm_hh_koopkr AS VARCHAR), 'Onbekend') AS edm_hh_koopkr,
         coalesce(CAST(edm_hh_opleid2 AS VARCHAR), 'Onbekend') AS edm_hh_opleid2,
         coalesce(CAST(edm_hh_functie AS VARCHAR), 'Onbekend') AS edm_hh_functie,
         coalesce(CAST(edm_hh_wontyp2 AS VARCHAR), 'Onbekend') AS edm_hh_wontyp2,
         coalesce(CAST(edm_hh_won_eig AS VARCHAR), 'Onbekend') AS edm_hh_won_eig,
         coalesce(CAST(edm_hh_zp_aanw AS VARCHAR), 'Onbekend') AS edm_hh_zp_aanw,
         coalesce(CAST(edm_hh_mbewust AS VARCHAR), 'Onbekend') AS edm_hh_mbewust,
         coalesce(CAST(edm_hh_e_type AS VARCHAR), 'Onbekend') AS edm_hh_e_type,
         coalesce(CAST(edm_hh_bs_srt AS VARCHAR), 'Onbekend') AS edm_hh_bs_srt,
         coalesce(CAST(edm_hh_b_spaar AS VARCHAR), 'Onbekend') AS edm_hh_b_spaar,
         coalesce(CAST(edm_hh_risavrs AS VARCHAR), 'Onbekend') AS edm_hh_risavrs,
         coalesce(CAST(edm_hh_fintype AS VARCHAR), 'Onbekend') AS edm_hh_fintype
FROM enriched
