-- blacklist_unmatched_passports: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT b.passport_num, b.entry_dt,
  EXISTS (SELECT 1 FROM client_hist c WHERE replace(c.passport_num, ' ', '') = replace(b.passport_num, ' ', ''))
    AS space_match
FROM bl_fact b
WHERE NOT EXISTS (SELECT 1 FROM client_hist c WHERE c.passport_num = b.passport_num)
