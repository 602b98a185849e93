SELECT source_file, substr(source_file, 1, 7) AS file_month, count(*) AS lines,
  count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  CAST(date_diff('day', last_day(TRY_CAST(substr(source_file, 1, 7) || '-01' AS DATE)), CAST(min(loaded_at) AS DATE)) AS INTEGER) AS delay_days
FROM landed_lines GROUP BY source_file
