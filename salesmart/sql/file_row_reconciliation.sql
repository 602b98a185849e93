SELECT c.source_file, raw_rows, rejected_rows, valid_rows, coalesce(s.n, 0) AS staged_rows,
  valid_rows - coalesce(s.n, 0) AS duplicate_rows
FROM (
  SELECT source_file, count(*) AS raw_rows, count(reject_reason) AS rejected_rows,
    count(*) - count(reject_reason) AS valid_rows
  FROM classified GROUP BY 1
) c LEFT JOIN (SELECT source_file, count(*) AS n FROM staged GROUP BY 1) s USING (source_file)
