-- passport_expiry_watchlist: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT client_id, passport_num, passport_valid_to,
  CAST(passport_valid_to - DATE '2025-03-05' AS INTEGER) AS days_left
FROM client_hist WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0'
  AND passport_valid_to BETWEEN DATE '2025-03-05' AND DATE '2025-03-05' + 30
