-- feed_file_dates: reference result in DuckDB SQL over the input tables.
SELECT * FROM (SELECT file_name,
  CASE WHEN regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt') THEN 'transactions'
       WHEN regexp_full_match(file_name, 'terminals_[0-9]{8}\.xlsx') THEN 'terminals'
       WHEN regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx') THEN 'passport_blacklist'
  END AS feed,
  CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS file_dt
FROM feed_inbox) WHERE feed IS NOT NULL AND file_dt IS NOT NULL
