SELECT customer_number, tenure_months, times_customer, age, has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty, days_to_sign, household_id, edm_hh_koopkr, edm_hh_mbewust, edm_hh_b_spaar, edm_hh_risavrs FROM retention_base
