-- contract_expiry_watchlist: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT a.account_num, a.client, a.valid_to,
  CAST(a.valid_to - DATE '2025-03-05' AS INTEGER) AS days_left, coalesce(c.live_cards, 0) AS live_cards
FROM (SELECT * FROM account_hist WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0'
        AND valid_to BETWEEN DATE '2025-03-05' AND DATE '2025-03-05' + 60) a
LEFT JOIN (SELECT account_num, count(*) AS live_cards FROM card_hist
           WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0' GROUP BY account_num) c USING (account_num)
