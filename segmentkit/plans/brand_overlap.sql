SELECT brand_set, count(*) AS customers FROM (
  SELECT customer_number, list_sort(list(DISTINCT brand_id)) AS brand_set FROM retention_base GROUP BY customer_number
) GROUP BY brand_set
