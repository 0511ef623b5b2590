-- load_transactions_fact: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt FROM fact
