SELECT file_month, reject_reason, rows, rows / total AS share FROM (
  SELECT substr(source_file, 1, 7) AS file_month, reject_reason, count(*) AS rows,
    sum(count(*)) OVER (PARTITION BY substr(source_file, 1, 7)) AS total
  FROM classified GROUP BY 1, 2
) WHERE reject_reason IS NOT NULL
