SELECT customer_number, brand_id, tenure_months, channel, times_customer, age, has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty, orientation_score, days_to_sign, household_id, edm_prov, edm_hh_4geotyp, edm_hh_lvnsfs2, edm_hh_koopkr, edm_hh_opleid2, edm_hh_functie, edm_hh_wontyp2, edm_hh_won_eig, edm_hh_zp_aanw, edm_hh_mbewust, edm_hh_e_type, edm_hh_bs_srt, edm_hh_b_spaar, edm_hh_risavrs, edm_hh_fintype, account_note, loaded_at, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_number, brand_id ORDER BY loaded_at DESC) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY customer_number, brand_id) AS n_versions
  FROM retention_base
) WHERE rn = 1
