-- fraud_report_day: reference result in DuckDB SQL over the input tables.
-- Only what had landed by the report's day counts.
WITH txn_feed AS (SELECT * FROM txn_feed WHERE CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE) <= DATE '2025-03-01'),
blacklist_feed AS (SELECT * FROM blacklist_feed WHERE CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE) <= DATE '2025-03-01'),
terminal_feed AS (SELECT * FROM terminal_feed WHERE CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.', 1), '%d%m%Y') AS DATE) <= DATE '2025-03-01'),
client_snap AS (SELECT * FROM client_snap WHERE snapshot_dt <= DATE '2025-03-01'),
account_snap AS (SELECT * FROM account_snap WHERE snapshot_dt <= DATE '2025-03-01'),
card_snap AS (SELECT * FROM card_snap WHERE snapshot_dt <= DATE '2025-03-01'),
{warehouse}
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone,
  event_type, DATE '2025-03-01' AS report_dt FROM labels
WHERE CAST(trans_date AS DATE) = DATE '2025-03-01' AND event_type IS NOT NULL
