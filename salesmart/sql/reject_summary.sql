SELECT reject_reason, count(*) AS rows FROM rejected GROUP BY 1 ORDER BY rows DESC, reject_reason
