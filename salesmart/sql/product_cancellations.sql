SELECT stock_code, coalesce(c, 0) AS cancelled_lines, coalesce(s, 0) AS staged_lines,
  coalesce(c, 0) / (coalesce(c, 0) + coalesce(s, 0)) AS cancel_rate
FROM (SELECT stock_code, count(*) AS c FROM rejected WHERE reject_reason = 'cancelled_order' AND stock_code IS NOT NULL GROUP BY 1)
FULL OUTER JOIN (SELECT stock_code, count(*) AS s FROM staged GROUP BY 1) USING (stock_code)
