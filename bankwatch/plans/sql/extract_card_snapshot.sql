-- extract_card_snapshot: reference result in DuckDB SQL over the input tables.
SELECT regexp_replace(card_num, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS card_num, regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account_num, create_dt, DATE '2025-03-01' AS update_dt FROM card_snap WHERE snapshot_dt = DATE '2025-03-01'
