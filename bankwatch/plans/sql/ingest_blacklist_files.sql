-- ingest_blacklist_files: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT passport_num, entry_dt, file_dt FROM bl_rows
