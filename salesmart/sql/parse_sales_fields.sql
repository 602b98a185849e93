SELECT row_seq, quantity_num, unit_price_num, customer_num, invoice_ts FROM parsed
