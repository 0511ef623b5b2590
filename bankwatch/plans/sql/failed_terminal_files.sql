-- failed_terminal_files: reference result in DuckDB SQL over the input tables.
WITH probs AS (
  SELECT file_name, terminal_id,
    CASE WHEN terminal_id IS NULL THEN 'null_terminal_id'
         WHEN bool_or(length(terminal_id) > 10 OR length(terminal_type) > 10 OR length(terminal_city) > 30
                      OR length(terminal_address) > 100) THEN 'over_width'
         WHEN count(DISTINCT {'a': terminal_type, 'b': terminal_city, 'c': terminal_address}) > 1
           THEN 'conflicting_rows' END AS problem
  FROM terminal_feed GROUP BY file_name, terminal_id
)
SELECT file_name, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS snapshot_dt, min(problem) AS reason
FROM probs WHERE problem IS NOT NULL GROUP BY file_name
