SELECT m.month_key, m.revenue AS staged_revenue, CAST(coalesce(f.r, 0) AS DECIMAL(24,2)) AS fact_revenue,
  CAST(m.revenue - coalesce(f.r, 0) AS DECIMAL(24,2)) AS gap
FROM monthly m LEFT JOIN (
  SELECT strftime(date_key, '%Y-%m') AS month_key, sum(revenue) AS r FROM fact GROUP BY 1
) f USING (month_key)
