-- fraud_rule_overlap: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT trans_id, expired, blacklisted, contract, hop, probing, event_type
FROM labels WHERE expired OR blacklisted OR contract OR hop OR probing
