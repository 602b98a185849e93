SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INTEGER) AS rank, description, revenue
FROM (
  SELECT p.description, CAST(sum(f.revenue) AS DECIMAL(24,2)) AS revenue
  FROM fact f JOIN product p USING (stock_code) WHERE p.description IS NOT NULL GROUP BY 1
) QUALIFY rank <= 15
