-- duplicate_transaction_lines: reference result in DuckDB SQL over the input tables.
SELECT file_name, sum(n) - count(*) AS extra_lines,
  count(*) FILTER (WHERE n > 1) AS groups
FROM (SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
             count(*) AS n
      FROM txn_feed GROUP BY ALL)
GROUP BY file_name HAVING sum(n) - count(*) > 0
