SELECT c.row_seq, c.invoice_no, c.stock_code, b.p.row_seq AS purchase_row_seq, b.p.invoice_no AS purchase_invoice_no,
  (epoch_us(c.invoice_ts) - epoch_us(b.p.invoice_date)) // 86400000000 AS days_to_cancel
FROM classified c
LEFT JOIN (
  SELECT c.row_seq, arg_max(s, (s.invoice_date, s.row_seq)) AS p
  FROM classified c JOIN staged s
    ON s.customer_id = TRY_CAST(trunc(c.customer_num) AS INTEGER) AND s.stock_code = c.stock_code
    AND s.invoice_date <= c.invoice_ts AND s.quantity >= -trunc(c.quantity_num) AND trunc(c.quantity_num) < 0
  WHERE c.reject_reason = 'cancelled_order'
  GROUP BY c.row_seq
) b ON b.row_seq = c.row_seq
WHERE c.reject_reason = 'cancelled_order'
