SELECT f.source_file,
  CASE WHEN bool_or(l.status = 'success') THEN 'skip' WHEN bool_or(l.status = 'failed') THEN 'retry' ELSE 'load' END AS action
FROM landing_files f LEFT JOIN ingestion_log l USING (source_file)
WHERE f.source_file LIKE '%.csv'
GROUP BY f.source_file
