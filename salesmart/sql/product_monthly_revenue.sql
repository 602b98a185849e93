SELECT stock_code, strftime(date_key, '%Y-%m') AS month_key, sum(CAST(quantity AS BIGINT)) AS units,
  CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue, count(DISTINCT invoice_no) AS invoices
FROM fact GROUP BY 1, 2
