SELECT country, strftime(invoice_date, '%Y-%m') AS month_key, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue,
  count(DISTINCT invoice_no) AS orders
FROM staged GROUP BY 1, 2
