SELECT invoice_no, stock_code, invoice_date, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (description, quantity, unit_price, customer_id, country, revenue)) > 1 AS conflicting
FROM typed GROUP BY invoice_no, stock_code, invoice_date HAVING count(*) >= 2
