-- extract_account_snapshot: reference result in DuckDB SQL over the input tables.
SELECT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account_num, valid_to, client, create_dt, DATE '2025-03-01' AS update_dt FROM account_snap WHERE snapshot_dt = DATE '2025-03-01'
