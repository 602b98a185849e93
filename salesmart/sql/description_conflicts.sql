SELECT c.stock_code, count(*) AS variants, p.description AS chosen,
  max(CASE WHEN c.description = p.description THEN c.n END) / sum(c.n) AS chosen_share
FROM desc_counts c JOIN product p USING (stock_code)
WHERE c.description IS NOT NULL GROUP BY c.stock_code, p.description HAVING count(*) >= 2
