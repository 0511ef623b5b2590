checked AS (
  SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
    CASE
      WHEN transaction_id IS NULL THEN 'missing_id'
      WHEN length(transaction_id) > 20 THEN 'long_id'
      WHEN transaction_date IS NULL
        OR NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date'
      WHEN amount IS NULL OR NOT regexp_full_match(amount, '-?[0-9]+([.,][0-9]{1,2})?')
        OR TRY_CAST(replace(amount, ',', '.') AS DECIMAL(14,2)) IS NULL THEN 'bad_amount'
      WHEN length(regexp_replace(card_num, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) > 25 OR length(terminal) > 20 OR length(oper_type) > 20
        OR length(oper_result) > 20 THEN 'too_long'
    END AS reason
  FROM txn_feed
),
accepted AS (
  SELECT transaction_id AS trans_id,
         CAST(strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS trans_date,
         CAST(replace(amount, ',', '.') AS DECIMAL(14,2)) AS amt,
         regexp_replace(card_num, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS card_num, oper_type, oper_result, terminal,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS update_dt, file_name
  FROM checked WHERE reason IS NULL
),
fact AS (
  SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt, file_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY update_dt ASC NULLS FIRST,
      file_name ASC NULLS FIRST, trans_date ASC NULLS FIRST, amt ASC NULLS FIRST,
      card_num ASC NULLS FIRST, terminal ASC NULLS FIRST, oper_type ASC NULLS FIRST,
      oper_result ASC NULLS FIRST) AS rn
    FROM accepted
    WHERE regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt') AND update_dt IS NOT NULL
  ) WHERE rn = 1
),
bl_rows AS (
  SELECT passport AS passport_num, CAST("date" AS DATE) AS entry_dt, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS file_dt, file_name
  FROM blacklist_feed WHERE passport IS NOT NULL
),
bl_fact AS (
  SELECT passport_num, entry_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY passport_num ORDER BY file_dt ASC NULLS FIRST,
      entry_dt ASC NULLS LAST) AS rn
    FROM bl_rows
    WHERE regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx') AND file_dt IS NOT NULL
  ) WHERE rn = 1
),
t_bad AS (
  SELECT DISTINCT file_name FROM terminal_feed
  WHERE terminal_id IS NULL OR length(terminal_id) > 10 OR length(terminal_type) > 10
     OR length(terminal_city) > 30 OR length(terminal_address) > 100
  UNION
  SELECT file_name FROM terminal_feed GROUP BY file_name, terminal_id
  HAVING count(DISTINCT {'a': terminal_type, 'b': terminal_city, 'c': terminal_address}) > 1
),
t_rows AS (
  SELECT DISTINCT terminal_id, terminal_type, terminal_city, terminal_address, file_name,
         CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS snapshot_dt
  FROM terminal_feed WHERE file_name NOT IN (SELECT file_name FROM t_bad)
),
client_src AS (SELECT client_id AS k, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, create_dt, snapshot_dt AS d FROM client_snap),
client_dedup AS (SELECT DISTINCT * FROM client_src WHERE k IS NOT NULL),
client_days AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM client_dedup)),
client_seq AS (
  SELECT s.*, dd.next_d, lag(s.d) OVER w AS prev_d, lag(dd.next_d) OVER w AS prev_next,
         ((lag(s.last_name) OVER w IS DISTINCT FROM s.last_name) OR (lag(s.first_name) OVER w IS DISTINCT FROM s.first_name) OR (lag(s.patronymic) OVER w IS DISTINCT FROM s.patronymic) OR (lag(s.passport_num) OVER w IS DISTINCT FROM s.passport_num) OR (lag(s.passport_valid_to) OVER w IS DISTINCT FROM s.passport_valid_to) OR (lag(s.phone) OVER w IS DISTINCT FROM s.phone)) AS differs, lead(s.d) OVER w IS NULL AS is_last
  FROM client_dedup s JOIN client_days dd USING (d)
  WINDOW w AS (PARTITION BY s.k ORDER BY s.d)
),
client_open AS (
  SELECT k, d AS action_day, CASE WHEN prev_d IS NULL THEN coalesce(create_dt, d) ELSE d END AS start_dt,
         '0' AS deleted_flg,
         CASE WHEN prev_d IS NULL THEN 'new' WHEN prev_next < d THEN 'returned' ELSE 'changed' END AS action,
         last_name, first_name, patronymic, passport_num, passport_valid_to, phone, date_of_birth
  FROM client_seq WHERE prev_d IS NULL OR prev_next < d OR differs
),
client_gone AS (
  SELECT k, prev_next AS action_day, prev_d AS seen FROM client_seq WHERE prev_d IS NOT NULL AND prev_next < d
  UNION ALL
  SELECT k, next_d AS action_day, d AS seen FROM client_seq WHERE is_last AND next_d IS NOT NULL
),
client_tomb AS (
  SELECT g.k, g.action_day, g.action_day AS start_dt, '1' AS deleted_flg, 'deleted' AS action, o.last_name, o.first_name, o.patronymic, o.passport_num, o.passport_valid_to, o.phone, o.date_of_birth
  FROM client_gone g ASOF JOIN client_open o ON g.k = o.k AND g.seen >= o.action_day
),
client_events AS (SELECT * FROM client_open UNION ALL SELECT * FROM client_tomb),
client_hist AS (
  SELECT k AS client_id, last_name, first_name, patronymic, passport_num, passport_valid_to, phone, date_of_birth, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY k ORDER BY action_day) - 1, DATE '2999-12-31') AS end_dt,
         deleted_flg, action, action_day
  FROM client_events
),
account_src AS (SELECT regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS k, valid_to, client, create_dt, snapshot_dt AS d FROM account_snap),
account_dedup AS (SELECT DISTINCT * FROM account_src WHERE k IS NOT NULL),
account_days AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM account_dedup)),
account_seq AS (
  SELECT s.*, dd.next_d, lag(s.d) OVER w AS prev_d, lag(dd.next_d) OVER w AS prev_next,
         ((lag(s.valid_to) OVER w IS DISTINCT FROM s.valid_to) OR (lag(s.client) OVER w IS DISTINCT FROM s.client)) AS differs, lead(s.d) OVER w IS NULL AS is_last
  FROM account_dedup s JOIN account_days dd USING (d)
  WINDOW w AS (PARTITION BY s.k ORDER BY s.d)
),
account_open AS (
  SELECT k, d AS action_day, CASE WHEN prev_d IS NULL THEN coalesce(create_dt, d) ELSE d END AS start_dt,
         '0' AS deleted_flg,
         CASE WHEN prev_d IS NULL THEN 'new' WHEN prev_next < d THEN 'returned' ELSE 'changed' END AS action,
         valid_to, client
  FROM account_seq WHERE prev_d IS NULL OR prev_next < d OR differs
),
account_gone AS (
  SELECT k, prev_next AS action_day, prev_d AS seen FROM account_seq WHERE prev_d IS NOT NULL AND prev_next < d
  UNION ALL
  SELECT k, next_d AS action_day, d AS seen FROM account_seq WHERE is_last AND next_d IS NOT NULL
),
account_tomb AS (
  SELECT g.k, g.action_day, g.action_day AS start_dt, '1' AS deleted_flg, 'deleted' AS action, o.valid_to, o.client
  FROM account_gone g ASOF JOIN account_open o ON g.k = o.k AND g.seen >= o.action_day
),
account_events AS (SELECT * FROM account_open UNION ALL SELECT * FROM account_tomb),
account_hist AS (
  SELECT k AS account_num, valid_to, client, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY k ORDER BY action_day) - 1, DATE '2999-12-31') AS end_dt,
         deleted_flg, action, action_day
  FROM account_events
),
card_src AS (SELECT regexp_replace(card_num, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS k, regexp_replace(account, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS account_num, create_dt, snapshot_dt AS d FROM card_snap),
card_dedup AS (SELECT DISTINCT * FROM card_src WHERE k IS NOT NULL),
card_days AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM card_dedup)),
card_seq AS (
  SELECT s.*, dd.next_d, lag(s.d) OVER w AS prev_d, lag(dd.next_d) OVER w AS prev_next,
         ((lag(s.account_num) OVER w IS DISTINCT FROM s.account_num)) AS differs, lead(s.d) OVER w IS NULL AS is_last
  FROM card_dedup s JOIN card_days dd USING (d)
  WINDOW w AS (PARTITION BY s.k ORDER BY s.d)
),
card_open AS (
  SELECT k, d AS action_day, CASE WHEN prev_d IS NULL THEN coalesce(create_dt, d) ELSE d END AS start_dt,
         '0' AS deleted_flg,
         CASE WHEN prev_d IS NULL THEN 'new' WHEN prev_next < d THEN 'returned' ELSE 'changed' END AS action,
         account_num
  FROM card_seq WHERE prev_d IS NULL OR prev_next < d OR differs
),
card_gone AS (
  SELECT k, prev_next AS action_day, prev_d AS seen FROM card_seq WHERE prev_d IS NOT NULL AND prev_next < d
  UNION ALL
  SELECT k, next_d AS action_day, d AS seen FROM card_seq WHERE is_last AND next_d IS NOT NULL
),
card_tomb AS (
  SELECT g.k, g.action_day, g.action_day AS start_dt, '1' AS deleted_flg, 'deleted' AS action, o.account_num
  FROM card_gone g ASOF JOIN card_open o ON g.k = o.k AND g.seen >= o.action_day
),
card_events AS (SELECT * FROM card_open UNION ALL SELECT * FROM card_tomb),
card_hist AS (
  SELECT k AS card_num, account_num, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY k ORDER BY action_day) - 1, DATE '2999-12-31') AS end_dt,
         deleted_flg, action, action_day
  FROM card_events
),
terminal_src AS (SELECT terminal_id AS k, terminal_type, terminal_city, terminal_address, snapshot_dt AS d FROM t_rows WHERE regexp_full_match(file_name, 'terminals_[0-9]{8}\.xlsx') AND snapshot_dt IS NOT NULL),
terminal_dedup AS (SELECT DISTINCT * FROM terminal_src WHERE k IS NOT NULL),
terminal_days AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT d FROM terminal_dedup)),
terminal_seq AS (
  SELECT s.*, dd.next_d, lag(s.d) OVER w AS prev_d, lag(dd.next_d) OVER w AS prev_next,
         ((lag(s.terminal_type) OVER w IS DISTINCT FROM s.terminal_type) OR (lag(s.terminal_city) OVER w IS DISTINCT FROM s.terminal_city) OR (lag(s.terminal_address) OVER w IS DISTINCT FROM s.terminal_address)) AS differs, lead(s.d) OVER w IS NULL AS is_last
  FROM terminal_dedup s JOIN terminal_days dd USING (d)
  WINDOW w AS (PARTITION BY s.k ORDER BY s.d)
),
terminal_open AS (
  SELECT k, d AS action_day, CASE WHEN prev_d IS NULL THEN d ELSE d END AS start_dt,
         '0' AS deleted_flg,
         CASE WHEN prev_d IS NULL THEN 'new' WHEN prev_next < d THEN 'returned' ELSE 'changed' END AS action,
         terminal_type, terminal_city, terminal_address
  FROM terminal_seq WHERE prev_d IS NULL OR prev_next < d OR differs
),
terminal_gone AS (
  SELECT k, prev_next AS action_day, prev_d AS seen FROM terminal_seq WHERE prev_d IS NOT NULL AND prev_next < d
  UNION ALL
  SELECT k, next_d AS action_day, d AS seen FROM terminal_seq WHERE is_last AND next_d IS NOT NULL
),
terminal_tomb AS (
  SELECT g.k, g.action_day, g.action_day AS start_dt, '1' AS deleted_flg, 'deleted' AS action, o.terminal_type, o.terminal_city, o.terminal_address
  FROM terminal_gone g ASOF JOIN terminal_open o ON g.k = o.k AND g.seen >= o.action_day
),
terminal_events AS (SELECT * FROM terminal_open UNION ALL SELECT * FROM terminal_tomb),
terminal_hist AS (
  SELECT k AS terminal_id, terminal_type, terminal_city, terminal_address, start_dt,
         coalesce(lead(start_dt) OVER (PARTITION BY k ORDER BY action_day) - 1, DATE '2999-12-31') AS end_dt,
         deleted_flg, action, action_day
  FROM terminal_events
),
pit_client AS (
  SELECT *, CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY client_id) THEN DATE '1000-01-01'
            ELSE start_dt END AS valid_from
  FROM client_hist
),
pit_account AS (
  SELECT *, CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY account_num) THEN DATE '1000-01-01'
            ELSE start_dt END AS valid_from
  FROM account_hist
),
pit_card AS (
  SELECT *, CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY card_num) THEN DATE '1000-01-01'
            ELSE start_dt END AS valid_from
  FROM card_hist
),
pit_terminal AS (
  SELECT *, CASE WHEN start_dt = min(start_dt) OVER (PARTITION BY terminal_id) THEN DATE '1000-01-01'
            ELSE start_dt END AS valid_from
  FROM terminal_hist
),
enriched AS (
  SELECT f.trans_id, f.trans_date, f.amt, f.card_num, f.oper_result, f.terminal, t.terminal_city,
         a.account_num, a.valid_to, cl.client_id, cl.passport_num, cl.passport_valid_to, cl.phone,
         cl.last_name || ' ' || cl.first_name || ' ' || cl.patronymic AS fio,
         f.oper_type, t.terminal_type
  FROM fact f
  LEFT JOIN pit_terminal t ON f.terminal = t.terminal_id
       AND CAST(f.trans_date AS DATE) BETWEEN t.valid_from AND t.end_dt
  LEFT JOIN pit_card c ON f.card_num = c.card_num
       AND CAST(f.trans_date AS DATE) BETWEEN c.valid_from AND c.end_dt
  LEFT JOIN pit_account a ON c.account_num = a.account_num
       AND CAST(f.trans_date AS DATE) BETWEEN a.valid_from AND a.end_dt
  LEFT JOIN pit_client cl ON a.client = cl.client_id
       AND CAST(f.trans_date AS DATE) BETWEEN cl.valid_from AND cl.end_dt
),
features AS (
  SELECT e.*,
    CASE WHEN card_num IS NULL THEN trans_date ELSE coalesce(lead(trans_date) OVER w, trans_date) END AS next_trans_date,
    CASE WHEN card_num IS NULL THEN terminal_city ELSE coalesce(lead(terminal_city) OVER w, terminal_city) END AS next_city,
    CASE WHEN card_num IS NULL THEN amt ELSE coalesce(lag(amt, 1) OVER w, amt) END AS lag_amt_1, CASE WHEN card_num IS NULL THEN amt ELSE coalesce(lag(amt, 2) OVER w, amt) END AS lag_amt_2,
    CASE WHEN card_num IS NULL THEN amt ELSE coalesce(lag(amt, 3) OVER w, amt) END AS lag_amt_3,
    CASE WHEN card_num IS NULL THEN trans_date ELSE coalesce(lag(trans_date, 1) OVER w, trans_date) END AS lag_time_1, CASE WHEN card_num IS NULL THEN trans_date ELSE coalesce(lag(trans_date, 2) OVER w, trans_date) END AS lag_time_2,
    CASE WHEN card_num IS NULL THEN trans_date ELSE coalesce(lag(trans_date, 3) OVER w, trans_date) END AS lag_time_3,
    CASE WHEN card_num IS NULL THEN oper_result ELSE coalesce(lag(oper_result, 1) OVER w, oper_result) END AS lag_oper_res_1,
    CASE WHEN card_num IS NULL THEN oper_result ELSE coalesce(lag(oper_result, 2) OVER w, oper_result) END AS lag_oper_res_2,
    CASE WHEN card_num IS NULL THEN oper_result ELSE coalesce(lag(oper_result, 3) OVER w, oper_result) END AS lag_oper_res_3,
    CASE WHEN card_num IS NULL THEN terminal_city ELSE coalesce(lag(terminal_city, 1) OVER w, terminal_city) END AS prev_city,
    CASE WHEN card_num IS NULL THEN trans_date ELSE coalesce(lag(trans_date, 1) OVER w, trans_date) END AS prev_trans_date
  FROM enriched e
  WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
),
labelled AS (
  SELECT f.*,
    coalesce(f.passport_valid_to IS NOT NULL AND f.trans_date > CAST(f.passport_valid_to AS TIMESTAMP), false) AS expired,
    EXISTS (SELECT 1 FROM bl_fact b WHERE b.passport_num = f.passport_num
            AND (b.entry_dt IS NULL OR b.entry_dt <= CAST(f.trans_date AS DATE))) AS blacklisted,
    coalesce(f.valid_to < CAST(f.trans_date AS DATE), false) AS contract,
    coalesce(f.terminal_city IS NOT NULL AND f.next_city IS NOT NULL AND f.terminal_city <> f.next_city
             AND epoch(f.next_trans_date) - epoch(f.trans_date) < 3600, false) AS hop,
    coalesce(f.terminal_city IS NOT NULL AND f.next_city IS NOT NULL AND f.terminal_city <> f.next_city
             AND epoch(f.next_trans_date) - epoch(f.trans_date) < 3600
             AND CAST(f.next_trans_date AS DATE) = CAST(f.trans_date AS DATE), false) AS hop_same_day,
    coalesce(f.terminal_city IS NOT NULL AND f.prev_city IS NOT NULL AND f.terminal_city <> f.prev_city
             AND epoch(f.trans_date) - epoch(f.prev_trans_date) < 3600, false) AS hop_later,
    coalesce(f.oper_result = 'SUCCESS' AND f.lag_oper_res_1 = 'REJECT' AND f.lag_oper_res_2 = 'REJECT'
             AND f.lag_oper_res_3 = 'REJECT' AND f.lag_amt_3 > f.lag_amt_2 AND f.lag_amt_2 > f.lag_amt_1
             AND f.lag_amt_1 > f.amt, false) AS falling_run,
    epoch(f.lag_time_1) - epoch(f.lag_time_3) <= 1200 AS rejects_within,
    epoch(f.trans_date) - epoch(f.lag_time_3) <= 1200 AS chain_within
  FROM features f
),
labels AS (
  SELECT *, falling_run AND rejects_within AS probing,
    CASE WHEN expired OR blacklisted THEN '1' WHEN contract THEN '2' WHEN hop THEN '3'
         WHEN falling_run AND rejects_within THEN '4' END AS event_type,
    CASE WHEN expired OR blacklisted THEN '1' WHEN contract THEN '2' WHEN hop_same_day THEN '3'
         WHEN falling_run AND rejects_within THEN '4' END AS event_type_same_day
  FROM labelled
)
