SELECT f.invoice_no, f.stock_code, f.date_key, f.quantity, f.unit_price, f.revenue, f.country, p.description
FROM fact f LEFT JOIN product p USING (stock_code)
