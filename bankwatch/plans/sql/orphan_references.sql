-- orphan_references: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT 'txn_card' AS "check", count(*) AS "rows",
  count(DISTINCT card_num) AS keys FROM fact WHERE card_num IS NOT NULL
  AND card_num NOT IN (SELECT card_num FROM card_hist WHERE card_num IS NOT NULL)
UNION ALL
SELECT 'txn_terminal', count(*), count(DISTINCT terminal) FROM fact WHERE terminal IS NOT NULL
  AND terminal NOT IN (SELECT terminal_id FROM terminal_hist WHERE terminal_id IS NOT NULL)
UNION ALL
SELECT 'card_account', count(*), count(DISTINCT account_num) FROM card_hist WHERE account_num IS NOT NULL
  AND account_num NOT IN (SELECT account_num FROM account_hist WHERE account_num IS NOT NULL)
UNION ALL
SELECT 'account_client', count(*), count(DISTINCT client) FROM account_hist WHERE client IS NOT NULL
  AND client NOT IN (SELECT client_id FROM client_hist WHERE client_id IS NOT NULL)
