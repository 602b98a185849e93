SELECT least(frequency, 10) AS orders, count(*) AS customers FROM rfm GROUP BY 1 ORDER BY 1
