WITH t AS (
  SELECT customer_number, brand_id, count(*) AS n_rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM retention_base GROUP BY customer_number, brand_id
), d AS (
  SELECT customer_number, brand_id, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM retention_base) GROUP BY customer_number, brand_id
)
SELECT t.customer_number, t.brand_id, t.n_rows, d.n_distinct, t.first_loaded, t.last_loaded
FROM t JOIN d ON t.customer_number = d.customer_number AND t.brand_id = d.brand_id
WHERE t.n_rows > 1
