-- apply_transaction_corrections: reference result in DuckDB SQL over the input tables.
WITH {warehouse},
valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY update_dt DESC,
      file_name ASC NULLS FIRST, trans_date ASC NULLS FIRST, amt ASC NULLS FIRST,
      card_num ASC NULLS FIRST, terminal ASC NULLS FIRST, oper_type ASC NULLS FIRST,
      oper_result ASC NULLS FIRST) AS rn
    FROM accepted
    WHERE regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt') AND update_dt IS NOT NULL
  ) WHERE rn = 1
),
both_rows AS (
  SELECT f.trans_id, f.trans_date IS DISTINCT FROM v.trans_date OR f.amt IS DISTINCT FROM v.amt
    OR f.card_num IS DISTINCT FROM v.card_num OR f.oper_type IS DISTINCT FROM v.oper_type
    OR f.oper_result IS DISTINCT FROM v.oper_result OR f.terminal IS DISTINCT FROM v.terminal AS differs
  FROM fact f JOIN valid v USING (trans_id)
)
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt
FROM fact WHERE trans_id IN (SELECT trans_id FROM both_rows WHERE NOT differs)
UNION ALL
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt
FROM valid WHERE trans_id IN (SELECT trans_id FROM both_rows WHERE differs)
