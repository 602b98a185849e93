SELECT source_file, strftime(invoice_date, '%Y-%m') AS invoice_month, count(*) AS rows,
  CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue
FROM staged WHERE strftime(invoice_date, '%Y-%m') < substr(source_file, 1, 7) GROUP BY 1, 2
