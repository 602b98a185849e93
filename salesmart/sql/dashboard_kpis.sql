SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(24,2)) AS total_revenue,
  count(DISTINCT invoice_no) AS orders,
  (SELECT count(*) FROM rfm) AS customers,
  (SELECT 100.0 * avg(CAST(is_repeat_customer AS INTEGER)) FROM rfm) AS repeat_rate_pct
FROM fact
