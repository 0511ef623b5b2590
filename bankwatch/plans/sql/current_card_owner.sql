-- current_card_owner: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT c.card_num, c.account_num,
  a.valid_to AS account_valid_to, a.client AS client_id,
  l.last_name || ' ' || l.first_name || ' ' || l.patronymic AS fio, l.passport_num, l.phone
FROM (SELECT * FROM card_hist WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') c
LEFT JOIN (SELECT * FROM account_hist WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') a
  ON c.account_num = a.account_num
LEFT JOIN (SELECT * FROM client_hist WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0') l ON a.client = l.client_id
