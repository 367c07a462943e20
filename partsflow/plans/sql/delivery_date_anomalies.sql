-- Order lines with unreadable dates or dates that run backwards, first issue only.
WITH d AS (
  SELECT orden_id, sku, fecha_orden, fecha_envio, fecha_entrega,
         (CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END) AS o, (CASE WHEN regexp_full_match(fecha_envio, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_envio, '%Y-%m-%d') AS DATE) END) AS s, (CASE WHEN regexp_full_match(fecha_entrega, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_entrega, '%Y-%m-%d') AS DATE) END) AS e FROM ordenes
), i AS (
  SELECT *, CASE
    WHEN (fecha_orden IS NOT NULL AND o IS NULL) OR (fecha_envio IS NOT NULL AND s IS NULL)
         OR (fecha_entrega IS NOT NULL AND e IS NULL) THEN 'unreadable'
    WHEN s < o THEN 'ship_before_order'
    WHEN e < s THEN 'delivery_before_ship' END AS issue
  FROM d
)
SELECT orden_id, sku, fecha_orden, fecha_envio, fecha_entrega, issue FROM i WHERE issue IS NOT NULL
