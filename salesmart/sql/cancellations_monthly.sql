SELECT strftime(CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
    THEN TRY_CAST(invoice_date AS TIMESTAMP) END, '%Y-%m') AS month_key,
  count(DISTINCT invoice_no) AS cancelled_invoices, count(*) AS cancelled_lines
FROM rejected WHERE reject_reason = 'cancelled_order' GROUP BY 1
