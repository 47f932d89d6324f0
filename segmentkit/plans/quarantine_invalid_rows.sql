SELECT *, len(reasons) > 0 AS quarantined FROM (
  SELECT *, list_filter([
    CASE WHEN brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands) THEN 'unknown_brand' END,
    CASE WHEN age IS NOT NULL AND (age < 16 OR age > 105) THEN 'age_range' END,
    CASE WHEN tenure_months IS NOT NULL AND tenure_months < 0 THEN 'negative_tenure' END,
    CASE WHEN days_to_sign IS NOT NULL AND days_to_sign < 0 THEN 'negative_days_to_sign' END,
    CASE WHEN orientation_score IS NOT NULL AND regexp_replace(orientation_score, '^\s+|\s+$', '', 'g') <> ''
          AND NOT coalesce(regexp_full_match(regexp_replace(orientation_score, '^\s+|\s+$', '', 'g'), '([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                           AND TRY_CAST(replace(regexp_replace(orientation_score, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) BETWEEN 0 AND 10, false)
         THEN 'bad_orientation_score' END,
    CASE WHEN channel IS NOT NULL AND channel NOT IN ('Face 2 Face', 'Inbound', 'Online', 'Online Partners', 'Outbound', 'Retail')
         THEN 'unknown_channel' END
  ], lambda x: x IS NOT NULL) AS reasons FROM retention_base
)
