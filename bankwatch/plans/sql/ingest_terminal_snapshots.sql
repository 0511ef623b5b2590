-- ingest_terminal_snapshots: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal_id, terminal_type, terminal_city, terminal_address, snapshot_dt FROM t_rows
