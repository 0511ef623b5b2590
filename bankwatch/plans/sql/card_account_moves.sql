-- card_account_moves: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, start_dt AS moved_on, from_account,
  account_num AS to_account
FROM (SELECT *, lag(account_num) OVER w AS from_account, lag(start_dt) OVER w AS prev_start
      FROM card_hist WHERE deleted_flg = '0' WINDOW w AS (PARTITION BY card_num ORDER BY start_dt))
WHERE prev_start IS NOT NULL AND from_account IS DISTINCT FROM account_num
