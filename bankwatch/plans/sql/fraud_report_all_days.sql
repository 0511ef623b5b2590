-- fraud_report_all_days: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type_same_day AS event_type,
  CAST(trans_date AS DATE) AS report_dt FROM labels WHERE event_type_same_day IS NOT NULL
