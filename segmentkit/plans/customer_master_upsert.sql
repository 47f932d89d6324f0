WITH allrows AS (
  SELECT *, 0 AS src FROM retention_base_prior UNION ALL SELECT *, 1 AS src FROM retention_base
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_number, brand_id ORDER BY src DESC, loaded_at DESC) AS rn,
           min(loaded_at) OVER (PARTITION BY customer_number, brand_id) AS first_seen,
           max(src) OVER (PARTITION BY customer_number, brand_id) AS in_current
    FROM allrows
  ) WHERE rn = 1
)
SELECT customer_number, brand_id, tenure_months, channel, times_customer, age, has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty, orientation_score, days_to_sign, household_id, edm_prov, edm_hh_4geotyp, edm_hh_lvnsfs2, edm_hh_koopkr, edm_hh_opleid2, edm_hh_functie, edm_hh_wontyp2, edm_hh_won_eig, edm_hh_zp_aanw, edm_hh_mbewust, edm_hh_e_type, edm_hh_bs_srt, edm_hh_b_spaar, edm_hh_risavrs, edm_hh_fintype, account_note, loaded_at, CASE WHEN in_current = 1 THEN 'active' ELSE 'left' END AS status, first_seen, loaded_at AS last_seen
FROM latest
