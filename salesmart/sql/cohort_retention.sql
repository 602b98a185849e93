SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, customers,
  customers / max(CASE WHEN month_offset = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM (
  SELECT strftime(c.first_ts, '%Y-%m') AS cohort_month,
    (year(s.invoice_date) * 12 + month(s.invoice_date)) - (year(c.first_ts) * 12 + month(c.first_ts)) AS month_offset,
    count(DISTINCT s.customer_id) AS customers
  FROM staged s JOIN cust c USING (customer_id) GROUP BY 1, 2
)
