-- card_multi_city_days: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, CAST(trans_date AS DATE) AS day,
  count(DISTINCT terminal_city) AS cities, count(*) AS txns
FROM enriched WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT terminal_city) >= 3
