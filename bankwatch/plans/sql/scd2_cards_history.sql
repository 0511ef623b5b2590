-- scd2_cards_history: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, account_num, start_dt, end_dt, deleted_flg FROM card_hist
