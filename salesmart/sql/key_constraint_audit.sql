SELECT 'staging' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT invoice_no, stock_code, invoice_date FROM staged GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'staging', 'null_required', (SELECT count(*) FROM staged WHERE invoice_no IS NULL OR stock_code IS NULL OR invoice_date IS NULL OR quantity IS NULL OR unit_price IS NULL OR customer_id IS NULL OR country IS NULL OR revenue IS NULL OR source_file IS NULL OR row_seq IS NULL)
UNION ALL
SELECT 'dim_customer' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_customer', 'null_required', (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL)
UNION ALL
SELECT 'dim_product' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT stock_code FROM product GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_product', 'null_required', (SELECT count(*) FROM product WHERE stock_code IS NULL)
UNION ALL
SELECT 'dim_date' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT date_key FROM dates GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_date', 'null_required', (SELECT count(*) FROM dates WHERE date_key IS NULL)
UNION ALL
SELECT 'dim_geography' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT country FROM geography GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'dim_geography', 'null_required', (SELECT count(*) FROM geography WHERE country IS NULL)
UNION ALL
SELECT 'fact_sales' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT invoice_no, stock_code, date_key FROM fact GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'fact_sales', 'null_required', (SELECT count(*) FROM fact WHERE invoice_no IS NULL OR stock_code IS NULL OR date_key IS NULL OR quantity IS NULL OR unit_price IS NULL OR revenue IS NULL)
UNION ALL
SELECT 'customer_rfm' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM rfm GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'customer_rfm', 'null_required', (SELECT count(*) FROM rfm WHERE customer_id IS NULL)
UNION ALL
SELECT 'sales_monthly' AS table_name, 'duplicate_key' AS check_name, (SELECT count(*) FROM (SELECT month_key FROM monthly GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'sales_monthly', 'null_required', (SELECT count(*) FROM monthly WHERE month_key IS NULL)
