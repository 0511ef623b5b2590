-- restate_fraud_report_day: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone,
  event_type, DATE '2025-02-28' AS report_dt FROM labels
WHERE CAST(trans_date AS DATE) = DATE '2025-02-28' AND event_type IS NOT NULL
