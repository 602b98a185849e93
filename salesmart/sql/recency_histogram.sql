SELECT bin, CAST(lo + bin * (hi - lo) / 30.0 AS DOUBLE) AS bin_low, count(*) AS customers FROM (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(29, (recency_days - lo) * 30 // (hi - lo)) END AS INTEGER) AS bin, lo, hi
  FROM rfm, (SELECT min(recency_days) AS lo, max(recency_days) AS hi FROM rfm)
) GROUP BY bin, lo, hi
