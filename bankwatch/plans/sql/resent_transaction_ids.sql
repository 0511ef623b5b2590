-- resent_transaction_ids: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT v.trans_id, v.variants, v.files, f.amt AS kept_amt,
  f.file_name AS kept_file
FROM (SELECT trans_id,
        count(DISTINCT {'a': trans_date, 'b': amt, 'c': card_num, 'd': oper_type, 'e': oper_result,
                        'f': terminal}) AS variants,
        count(DISTINCT file_name) AS files
      FROM accepted GROUP BY trans_id) v
LEFT JOIN fact f USING (trans_id)
WHERE v.variants >= 2
