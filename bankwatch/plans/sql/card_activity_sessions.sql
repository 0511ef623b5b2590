-- card_activity_sessions: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, min(trans_date) AS session_start,
  max(trans_date) AS session_end, count(*) AS txns, count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
  count(DISTINCT terminal_city) AS cities
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(trans_date) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS prev
            FROM enriched WHERE card_num IS NOT NULL))
GROUP BY card_num, sid
