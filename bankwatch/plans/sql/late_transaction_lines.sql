-- late_transaction_lines: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT file_name, count(*) AS late_lines, max(update_dt - CAST(trans_date AS DATE)) AS max_days_late FROM accepted WHERE CAST(trans_date AS DATE) < update_dt GROUP BY file_name
