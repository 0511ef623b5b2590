-- dimension_change_counts: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT entity, snapshot_dt, action, count(*) AS keys FROM (SELECT 'client' AS entity, client_id AS key_value, action_day AS snapshot_dt, action FROM client_hist UNION ALL SELECT 'account' AS entity, account_num AS key_value, action_day AS snapshot_dt, action FROM account_hist UNION ALL SELECT 'card' AS entity, card_num AS key_value, action_day AS snapshot_dt, action FROM card_hist UNION ALL SELECT 'terminal' AS entity, terminal_id AS key_value, action_day AS snapshot_dt, action FROM terminal_hist) GROUP BY ALL
