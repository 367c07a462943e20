-- Order lines with at least one unusable field, and the reasons in a fixed order.
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN cliente_id IS NULL THEN 'cliente_id' END,
    CASE WHEN sku IS NULL THEN 'sku' END,
    CASE WHEN coalesce(TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) < 1, true) THEN 'cantidad' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
                           AND TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) > 0, false) THEN 'precio' END,
    CASE WHEN (CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'fecha_orden' END,
    CASE WHEN fecha_envio IS NOT NULL AND (CASE WHEN regexp_full_match(fecha_envio, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_envio, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'fecha_envio' END,
    CASE WHEN fecha_entrega IS NOT NULL AND (CASE WHEN regexp_full_match(fecha_entrega, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fecha_entrega, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'fecha_entrega' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ordenes
)
SELECT orden_id, sucursal_id, cliente_id, sku, cantidad, precio, fecha_orden, fecha_envio, fecha_entrega, reasons
FROM r WHERE len(reasons) > 0
