-- fraud_events_by_city: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT terminal_city, event_type, count(*) AS events,
  CAST(sum(amt) AS DECIMAL(24,2)) AS amount FROM labels WHERE event_type IS NOT NULL GROUP BY ALL
