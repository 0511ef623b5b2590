-- card_daily_activity: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, CAST(trans_date AS DATE) AS day, count(*) AS txns,
  count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
  CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(24,2)) AS success_amt,
  max(amt) AS max_amt
FROM fact WHERE card_num IS NOT NULL GROUP BY card_num, day
