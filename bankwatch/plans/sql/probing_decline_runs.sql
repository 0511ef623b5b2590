-- probing_decline_runs: reference result in DuckDB SQL over the input tables.
WITH {warehouse}
SELECT card_num, min(trans_date) AS run_start, max(trans_date) AS run_end,
  count(*) AS rejects, coalesce(bool_and(CASE WHEN NOT first_in_run THEN amt < prev_amt END), true) AS falling,
  coalesce(bool_or(CASE WHEN last_in_run THEN next_res IS NOT DISTINCT FROM 'SUCCESS' AND has_next END), false)
    AS ended_in_success,
  (epoch(max(trans_date)) - epoch(min(trans_date))) / 60.0 AS minutes
FROM (
  SELECT *, sum(CASE WHEN first_in_run THEN 1 ELSE 0 END)
              OVER (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS UNBOUNDED PRECEDING) AS rid
  FROM (
    SELECT *, (prev_res IS DISTINCT FROM 'REJECT') AS first_in_run,
           (next_res IS DISTINCT FROM 'REJECT') AS last_in_run
    FROM (SELECT *, lag(oper_result) OVER w AS prev_res, lag(amt) OVER w AS prev_amt,
                 lead(oper_result) OVER w AS next_res, lead(trans_id) OVER w IS NOT NULL AS has_next
          FROM fact WHERE card_num IS NOT NULL
          WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id))
  ) WHERE oper_result = 'REJECT'
)
GROUP BY card_num, rid HAVING count(*) >= 3
