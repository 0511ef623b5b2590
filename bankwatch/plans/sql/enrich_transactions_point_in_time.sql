-- enrich_transactions_point_in_time: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_id, trans_date, amt, card_num, oper_result, terminal, terminal_city, account_num, valid_to, client_id, passport_num, passport_valid_to, phone, fio FROM enriched
