-- reject_rate_by_terminal_type: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal_type, oper_type, count(*) AS txns,
  count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
  (count(*) FILTER (WHERE oper_result = 'REJECT')) / count(*) AS reject_share
FROM enriched GROUP BY ALL
