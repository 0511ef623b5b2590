-- client_daily_spend: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT client_id, CAST(trans_date AS DATE) AS day, count(*) AS txns,
  count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
  CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(24,2)) AS spend,
  count(DISTINCT card_num) AS cards
FROM enriched WHERE client_id IS NOT NULL GROUP BY ALL
