-- quarantine_reasons_by_file: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT file_name, reason, count(*) AS lines
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
