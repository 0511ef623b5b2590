-- scd2_accounts_history: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT account_num, valid_to, client, start_dt, end_dt, deleted_flg FROM account_hist
