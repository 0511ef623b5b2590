-- extract_client_snapshot: reference result in DuckDB SQL over the input tables.
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, create_dt, DATE '2025-03-01' AS update_dt FROM client_snap WHERE snapshot_dt = DATE '2025-03-01'
