WITH lv AS (SELECT DISTINCT channel AS level FROM retention_base WHERE channel IS NOT NULL)
SELECT customer_number, brand_id, loaded_at, 'channel_' || lv.level AS "column", CASE WHEN channel IS NULL THEN 0 ELSE CAST(channel = lv.level AS INTEGER) END AS value
FROM retention_base, lv
