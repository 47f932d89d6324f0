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
),
enriched AS (
  SELECT l.*, r.channel, r.household_id, r.edm_prov, r.edm_hh_4geotyp, r.edm_hh_lvnsfs2, r.edm_hh_koopkr, r.edm_hh_opleid2, r.edm_hh_functie, r.edm_hh_wontyp2, r.edm_hh_won_eig, r.edm_hh_zp_aanw, r.edm_hh_mbewust, r.edm_hh_e_type, r.edm_hh_bs_srt, r.edm_hh_b_spaar, r.edm_hh_risavrs, r.edm_hh_fintype, r.account_note, r.loaded_at
  FROM banded l
  JOIN retention_base r ON l.customer_number = r.customer_number AND l.brand_id = r.brand_id
),
prep AS (
  SELECT tenure_band AS segment,
         coalesce(CAST(has_feed_in AS DOUBLE), (SELECT quantile_cont(CAST(has_feed_in AS DOUBLE), 0.5) FROM enriched)) AS has_feed_in,
         coalesce(CAST(profile_filled AS DOUBLE), (SELECT quantile_cont(CAST(profile_filled AS DOUBLE), 0.5) FROM enriched)) AS profile_filled,
         coalesce(CAST(consent AS DOUBLE), (SELECT quantile_cont(CAST(consent AS DOUBLE), 0.5) FROM enriched)) AS consent,
         coalesce(CAST(loyalty AS DOUBLE), (SELECT quantile_cont(CAST(loyalty AS DOUBLE), 0.5) FROM enriched)) AS loyalty,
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
),
overall AS (
  SELECT 'has_feed_in' AS feature, avg(has_feed_in) AS overall_mean, stddev_pop(has_feed_in) AS sd FROM prep
  UNION ALL
  SELECT 'profile_filled' AS feature, avg(profile_filled) AS overall_mean, stddev_pop(profile_filled) AS sd FROM prep
  UNION ALL
  SELECT 'consent' AS feature, avg(consent) AS overall_mean, stddev_pop(consent) AS sd FROM prep
  UNION ALL
  SELECT 'loyalty' AS feature, avg(loyalty) AS overall_mean, stddev_pop(loyalty) AS sd FROM prep
), segmeans AS (
  SELECT segment, 'has_feed_in' AS feature, avg(has_feed_in) AS seg_mean FROM prep GROUP BY segment
  UNION ALL
  SELECT segment, 'profile_filled' AS feature, avg(profile_filled) AS seg_mean FROM prep GROUP BY segment
  UNION ALL
  SELECT segment, 'consent' AS feature, avg(consent) AS seg_mean FROM prep GROUP BY segment
  UNION ALL
  SELECT segment, 'loyalty' AS feature, avg(loyalty) AS seg_mean FROM prep GROUP BY segment
), zs AS (
  SELECT s.segment, s.feature, s.seg_mean, o.overall_mean,
         CASE WHEN o.sd > 0 THEN (s.seg_mean - o.overall_mean) / o.sd END AS zscore
  FROM segmeans s JOIN overall o USING (feature)
),
segs AS (
  SELECT segment, count(*) AS n_seg FROM prep GROUP BY segment
), cat AS (
  SELECT segment, 'edm_prov=' || edm_prov AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_4geotyp=' || edm_hh_4geotyp AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_lvnsfs2=' || edm_hh_lvnsfs2 AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_koopkr=' || edm_hh_koopkr AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_opleid2=' || edm_hh_opleid2 AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_functie=' || edm_hh_functie AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_wontyp2=' || edm_hh_wontyp2 AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_won_eig=' || edm_hh_won_eig AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_zp_aanw=' || edm_hh_zp_aanw AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_mbewust=' || edm_hh_mbewust AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_e_type=' || edm_hh_e_type AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_bs_srt=' || edm_hh_bs_srt AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_b_spaar=' || edm_hh_b_spaar AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_risavrs=' || edm_hh_risavrs AS feature FROM prep
  UNION ALL
  SELECT segment, 'edm_hh_fintype=' || edm_hh_fintype AS feature FROM prep
), feats AS (
  SELECT feature, count(*) / (SELECT count(*) FROM prep) AS p_overall FROM cat GROUP BY feature
), cnt AS (
  SELECT segment, feature, count(*) AS n FROM cat GROUP BY segment, feature
), lift AS (
  SELECT s.segment, f.feature, coalesce(c.n, 0) / s.n_seg AS p_segment, f.p_overall,
         (coalesce(c.n, 0) / s.n_seg) / (f.p_overall + 1e-9) AS lift,
         ln((coalesce(c.n, 0) / s.n_seg) / (f.p_overall + 1e-9) + 1e-9) AS log_lift
  FROM segs s CROSS JOIN feats f LEFT JOIN cnt c ON c.segment = s.segment AND c.feature = f.feature
),
act AS (
  SELECT segment, feature, CASE WHEN o.sd > 0 THEN (s.seg_mean - o.overall_mean) / o.sd ELSE 0.0 END AS mean
  FROM segmeans s JOIN overall o USING (feature)
  UNION ALL
  SELECT segment, feature, p_segment AS mean FROM lift
)
SELECT * FROM act
