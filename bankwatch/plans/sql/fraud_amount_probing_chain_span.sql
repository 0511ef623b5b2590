-- fraud_amount_probing_chain_span: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone FROM labels WHERE falling_run AND chain_within
