SELECT customer_id, count(DISTINCT country) AS countries, arg_min(country, row_seq) AS first_country,
  arg_max(country, row_seq) AS last_country
FROM staged GROUP BY 1 HAVING count(DISTINCT country) >= 2
