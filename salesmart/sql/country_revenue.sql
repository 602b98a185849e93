SELECT country, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue FROM fact GROUP BY 1 ORDER BY revenue DESC, country
