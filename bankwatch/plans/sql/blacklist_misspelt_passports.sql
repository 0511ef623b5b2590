-- blacklist_misspelt_passports: reference result in DuckDB SQL over the input tables, comparing all with all.
WITH {warehouse},
unmatched AS (
  SELECT passport_num, entry_dt, replace(passport_num, ' ', '') AS listed FROM bl_fact b
  WHERE NOT EXISTS (SELECT 1 FROM client_hist c WHERE replace(c.passport_num, ' ', '') = replace(b.passport_num, ' ', ''))
),
known AS (SELECT DISTINCT client_id, passport_num AS client_passport FROM client_hist WHERE passport_num IS NOT NULL)
SELECT passport_num, entry_dt, client_id, client_passport,
  CAST(levenshtein(listed, replace(client_passport, ' ', '')) AS INTEGER) AS distance
FROM unmatched, known
WHERE levenshtein(listed, replace(client_passport, ' ', '')) BETWEEN 1 AND 2
