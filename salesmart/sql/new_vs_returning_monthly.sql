SELECT strftime(s.invoice_date, '%Y-%m') AS month_key, count(DISTINCT s.customer_id) AS customers,
  count(DISTINCT CASE WHEN strftime(s.invoice_date, '%Y-%m') = strftime(c.first_ts, '%Y-%m') THEN s.customer_id END) AS new_customers,
  count(DISTINCT CASE WHEN strftime(s.invoice_date, '%Y-%m') > strftime(c.first_ts, '%Y-%m') THEN s.customer_id END) AS returning_customers
FROM staged s JOIN cust c USING (customer_id) GROUP BY 1
