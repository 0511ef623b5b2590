-- history_integrity_check: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT 'client' AS entity, count(*) AS keys, sum(versions) AS versions, sum(open_rows) AS open_rows,
  sum(live_rows) AS live_rows, count(*) FILTER (WHERE open_rows <> 1 OR broken) AS bad_keys
FROM (SELECT client_id, count(*) AS versions, count(*) FILTER (WHERE end_dt = DATE '2999-12-31') AS open_rows,
        count(*) FILTER (WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') AS live_rows,
        bool_or(end_dt < start_dt OR (prev_end IS NOT NULL AND prev_end + 1 <> start_dt)) AS broken
      FROM (SELECT *, lag(end_dt) OVER (PARTITION BY client_id ORDER BY start_dt, end_dt) AS prev_end FROM client_hist)
      GROUP BY client_id)
UNION ALL
SELECT 'account' AS entity, count(*) AS keys, sum(versions) AS versions, sum(open_rows) AS open_rows,
  sum(live_rows) AS live_rows, count(*) FILTER (WHERE open_rows <> 1 OR broken) AS bad_keys
FROM (SELECT account_num, count(*) AS versions, count(*) FILTER (WHERE end_dt = DATE '2999-12-31') AS open_rows,
        count(*) FILTER (WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') AS live_rows,
        bool_or(end_dt < start_dt OR (prev_end IS NOT NULL AND prev_end + 1 <> start_dt)) AS broken
      FROM (SELECT *, lag(end_dt) OVER (PARTITION BY account_num ORDER BY start_dt, end_dt) AS prev_end FROM account_hist)
      GROUP BY account_num)
UNION ALL
SELECT 'card' AS entity, count(*) AS keys, sum(versions) AS versions, sum(open_rows) AS open_rows,
  sum(live_rows) AS live_rows, count(*) FILTER (WHERE open_rows <> 1 OR broken) AS bad_keys
FROM (SELECT card_num, count(*) AS versions, count(*) FILTER (WHERE end_dt = DATE '2999-12-31') AS open_rows,
        count(*) FILTER (WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') AS live_rows,
        bool_or(end_dt < start_dt OR (prev_end IS NOT NULL AND prev_end + 1 <> start_dt)) AS broken
      FROM (SELECT *, lag(end_dt) OVER (PARTITION BY card_num ORDER BY start_dt, end_dt) AS prev_end FROM card_hist)
      GROUP BY card_num)
UNION ALL
SELECT 'terminal' AS entity, count(*) AS keys, sum(versions) AS versions, sum(open_rows) AS open_rows,
  sum(live_rows) AS live_rows, count(*) FILTER (WHERE open_rows <> 1 OR broken) AS bad_keys
FROM (SELECT terminal_id, count(*) AS versions, count(*) FILTER (WHERE end_dt = DATE '2999-12-31') AS open_rows,
        count(*) FILTER (WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') AS live_rows,
        bool_or(end_dt < start_dt OR (prev_end IS NOT NULL AND prev_end + 1 <> start_dt)) AS broken
      FROM (SELECT *, lag(end_dt) OVER (PARTITION BY terminal_id ORDER BY start_dt, end_dt) AS prev_end FROM terminal_hist)
      GROUP BY terminal_id)
