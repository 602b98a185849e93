SELECT CASE WHEN orders <= 1 THEN 'One-time' WHEN orders <= 4 THEN 'Repeat' ELSE 'Loyal' END AS segment,
  count(*) AS customers, avg(orders) AS avg_orders,
  avg(CASE WHEN orders > 1 THEN ((epoch(last_ts) - epoch(first_ts)) / 86400.0) / (orders - 1) END) AS avg_days_between_orders
FROM cust GROUP BY 1
