-- load_reconciliation: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT c.file_name, c.lines, c.accepted, c.quarantined,
  coalesce(i.inserted, 0) AS inserted, c.accepted - coalesce(i.inserted, 0) AS skipped
FROM (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
      FROM checked GROUP BY file_name) c
LEFT JOIN (SELECT file_name, count(*) AS inserted FROM fact GROUP BY file_name) i USING (file_name)
