-- ingest_transaction_lines: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT * FROM accepted
