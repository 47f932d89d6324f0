SELECT customer_number, brand_id, loaded_at,
       coalesce(CAST(age AS DOUBLE), (SELECT avg(CAST(age AS DOUBLE)) FROM retention_base)) AS age_filled
FROM retention_base
