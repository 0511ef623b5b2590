-- approx_top_terminals: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal, CAST(count(*) AS DOUBLE) AS approx_txns
FROM fact WHERE terminal IS NOT NULL GROUP BY terminal
HAVING count(*) > 0.01 * (SELECT count(*) FROM fact)
