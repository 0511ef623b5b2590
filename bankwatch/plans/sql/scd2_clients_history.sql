-- scd2_clients_history: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, start_dt, end_dt, deleted_flg FROM client_hist
