-- Per branch: lines, delivered lines, mean/max lead days, deliveries before shipping.
WITH d AS (
  SELECT sucursal_id, (CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END) AS o, (CASE WHEN regexp_full_match(fecha_envio, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_envio, '%Y-%m-%d') AS DATE) END) AS s, (CASE WHEN regexp_full_match(fecha_entrega, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_entrega, '%Y-%m-%d') AS DATE) END) AS e FROM ordenes
)
SELECT sucursal_id, count(*) AS lines, count(e - o) AS delivered,
       CAST(avg(e - o) AS DOUBLE) AS avg_days, CAST(max(e - o) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE e < s) AS early_deliveries
FROM d GROUP BY sucursal_id
