-- quarantine_transaction_lines: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name, reason FROM checked WHERE reason IS NOT NULL
