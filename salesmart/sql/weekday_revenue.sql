SELECT d.day_of_week, CAST(sum(f.revenue) AS DECIMAL(24,2)) AS revenue, count(DISTINCT f.invoice_no) AS orders,
  count(DISTINCT f.date_key) AS days
FROM fact f JOIN dates d USING (date_key) GROUP BY 1
