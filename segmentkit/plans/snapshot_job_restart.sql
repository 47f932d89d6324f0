SELECT 'source' AS name, DATE '2026-02-28' AS as_of, count(*) AS rows FROM retention_base
UNION ALL SELECT 'model', DATE '2026-02-28', count(*) FROM retention_base
UNION ALL SELECT 'enriched', DATE '2026-02-28', count(*) FROM retention_base l
  JOIN retention_base r ON l.customer_number = r.customer_number AND l.brand_id = r.brand_id
