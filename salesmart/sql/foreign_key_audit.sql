SELECT 'customer' AS constraint_name, count(*) AS violations FROM fact
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'product', count(*) FROM fact
  WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM product WHERE stock_code IS NOT NULL)
UNION ALL SELECT 'date', count(*) FROM fact
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dates)
UNION ALL SELECT 'country', count(*) FROM fact
  WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM geography WHERE country IS NOT NULL)
