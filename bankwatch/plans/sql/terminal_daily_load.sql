-- terminal_daily_load: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal, CAST(trans_date AS DATE) AS day, count(*) AS txns,
  count(DISTINCT card_num) AS cards, CAST(sum(amt) AS DECIMAL(24,2)) AS amount
FROM fact WHERE terminal IS NOT NULL GROUP BY terminal, day
