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
)
SELECT tenure_band AS segment, 'has_feed_in' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(has_feed_in AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT tenure_band AS segment, 'profile_filled' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(profile_filled AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT tenure_band AS segment, 'consent' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(consent AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT tenure_band AS segment, 'loyalty' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(loyalty AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT segment, 'edm_prov' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_prov AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_prov) AS rn
    FROM enriched WHERE edm_prov IS NOT NULL GROUP BY tenure_band, edm_prov) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_prov', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_prov IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_4geotyp' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_4geotyp AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_4geotyp) AS rn
    FROM enriched WHERE edm_hh_4geotyp IS NOT NULL GROUP BY tenure_band, edm_hh_4geotyp) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_4geotyp', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_4geotyp IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_lvnsfs2' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_lvnsfs2 AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_lvnsfs2) AS rn
    FROM enriched WHERE edm_hh_lvnsfs2 IS NOT NULL GROUP BY tenure_band, edm_hh_lvnsfs2) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_lvnsfs2', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_lvnsfs2 IS NOT NULL)
UNION ALL
SELECT tenure_band AS segment, 'edm_hh_koopkr' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(edm_hh_koopkr AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT segment, 'edm_hh_opleid2' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_opleid2 AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_opleid2) AS rn
    FROM enriched WHERE edm_hh_opleid2 IS NOT NULL GROUP BY tenure_band, edm_hh_opleid2) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_opleid2', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_opleid2 IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_functie' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_functie AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_functie) AS rn
    FROM enriched WHERE edm_hh_functie IS NOT NULL GROUP BY tenure_band, edm_hh_functie) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_functie', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_functie IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_wontyp2' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_wontyp2 AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_wontyp2) AS rn
    FROM enriched WHERE edm_hh_wontyp2 IS NOT NULL GROUP BY tenure_band, edm_hh_wontyp2) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_wontyp2', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_wontyp2 IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_won_eig' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_won_eig AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_won_eig) AS rn
    FROM enriched WHERE edm_hh_won_eig IS NOT NULL GROUP BY tenure_band, edm_hh_won_eig) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_won_eig', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_won_eig IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_zp_aanw' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_zp_aanw AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_zp_aanw) AS rn
    FROM enriched WHERE edm_hh_zp_aanw IS NOT NULL GROUP BY tenure_band, edm_hh_zp_aanw) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_zp_aanw', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_zp_aanw IS NOT NULL)
UNION ALL
SELECT tenure_band AS segment, 'edm_hh_mbewust' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(edm_hh_mbewust AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT segment, 'edm_hh_e_type' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_e_type AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_e_type) AS rn
    FROM enriched WHERE edm_hh_e_type IS NOT NULL GROUP BY tenure_band, edm_hh_e_type) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_e_type', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_e_type IS NOT NULL)
UNION ALL
SELECT segment, 'edm_hh_bs_srt' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_bs_srt AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_bs_srt) AS rn
    FROM enriched WHERE edm_hh_bs_srt IS NOT NULL GROUP BY tenure_band, edm_hh_bs_srt) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_bs_srt', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_bs_srt IS NOT NULL)
UNION ALL
SELECT tenure_band AS segment, 'edm_hh_b_spaar' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(edm_hh_b_spaar AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT tenure_band AS segment, 'edm_hh_risavrs' AS feature, CAST(NULL AS VARCHAR) AS mode, avg(CAST(edm_hh_risavrs AS DOUBLE)) AS mean FROM enriched GROUP BY tenure_band
UNION ALL
SELECT segment, 'edm_hh_fintype' AS feature, mode, CAST(NULL AS DOUBLE) AS mean FROM (
    SELECT tenure_band AS segment, edm_hh_fintype AS mode, row_number() OVER (PARTITION BY tenure_band ORDER BY count(*) DESC, edm_hh_fintype) AS rn
    FROM enriched WHERE edm_hh_fintype IS NOT NULL GROUP BY tenure_band, edm_hh_fintype) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT tenure_band, 'edm_hh_fintype', CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched x WHERE x.tenure_band = e.tenure_band AND x.edm_hh_fintype IS NOT NULL)
