SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM (SELECT country, CAST(sum(revenue) AS DECIMAL(24,2)) AS revenue FROM fact GROUP BY 1)
QUALIFY rank <= 15
