SELECT segment, count(*) AS customers FROM rfm GROUP BY 1 ORDER BY customers DESC, segment
