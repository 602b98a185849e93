SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, revenue,
  source_file, row_seq
FROM staged
