WITH latest AS (
  SELECT * FROM retention_base_prior
  QUALIFY row_number() OVER (PARTITION BY customer_number, brand_id ORDER BY loaded_at DESC) = 1
),
cuts AS (SELECT quantile_cont(CAST(tenure_months AS DOUBLE), [0.25, 0.5]) AS q FROM latest),
tagged AS (
  SELECT latest.*,
         CASE WHEN tenure_months IS NULL THEN 'Geen klant'
              WHEN tenure_months <= q[1] THEN 'Net klant'
              WHEN tenure_months <= q[2] THEN 'Medium lang klant'
              ELSE 'Heel lang klant' END AS tenure_band,
         CAST((customer_number, brand_id) NOT IN (SELECT (customer_number, brand_id) FROM retention_base) AS BIGINT) AS is_lost
  FROM latest, cuts
),
long AS (
  SELECT 'channel' AS feature, coalesce(CAST(channel AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'has_feed_in' AS feature, coalesce(CAST(has_feed_in AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'profile_filled' AS feature, coalesce(CAST(profile_filled AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'consent' AS feature, coalesce(CAST(consent AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'loyalty' AS feature, coalesce(CAST(loyalty AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_prov' AS feature, coalesce(CAST(edm_prov AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_4geotyp' AS feature, coalesce(CAST(edm_hh_4geotyp AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_lvnsfs2' AS feature, coalesce(CAST(edm_hh_lvnsfs2 AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_koopkr' AS feature, coalesce(CAST(edm_hh_koopkr AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_opleid2' AS feature, coalesce(CAST(edm_hh_opleid2 AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_functie' AS feature, coalesce(CAST(edm_hh_functie AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_wontyp2' AS feature, coalesce(CAST(edm_hh_wontyp2 AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_won_eig' AS feature, coalesce(CAST(edm_hh_won_eig AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_zp_aanw' AS feature, coalesce(CAST(edm_hh_zp_aanw AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_mbewust' AS feature, coalesce(CAST(edm_hh_mbewust AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_e_type' AS feature, coalesce(CAST(edm_hh_e_type AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_bs_srt' AS feature, coalesce(CAST(edm_hh_bs_srt AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_b_spaar' AS feature, coalesce(CAST(edm_hh_b_spaar AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_risavrs' AS feature, coalesce(CAST(edm_hh_risavrs AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'edm_hh_fintype' AS feature, coalesce(CAST(edm_hh_fintype AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
  UNION ALL
  SELECT 'tenure_band' AS feature, coalesce(CAST(tenure_band AS VARCHAR), 'Onbekend') AS level, is_lost FROM tagged
)
SELECT feature, level, count(*) AS customers, CAST(sum(is_lost) AS BIGINT) AS lost,
       sum(is_lost) / count(*) AS churn_rate,
       (sum(is_lost) / count(*)) / nullif((SELECT avg(is_lost) FROM tagged), 0) AS lift
FROM long GROUP BY feature, level
