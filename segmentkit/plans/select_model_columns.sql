SELECT customer_number, brand_id, times_customer, tenure_months, age, has_feed_in, live_contacts, profile_filled, online_visits, consent, loyalty, orientation_score, days_to_sign FROM retention_base
