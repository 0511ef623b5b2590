-- terminals_as_of: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal_id, terminal_type, terminal_city, terminal_address
FROM terminal_hist WHERE start_dt <= DATE '2025-02-27' AND end_dt >= DATE '2025-02-27' AND deleted_flg = '0'
