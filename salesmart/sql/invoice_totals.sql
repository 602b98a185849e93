SELECT invoice_no, count(*) AS lines, count(DISTINCT customer_id) AS customers,
  min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
  sum(CAST(quantity AS BIGINT)) AS units, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue
FROM staged GROUP BY 1
