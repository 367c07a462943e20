-- Stock per SKU, units on current order lines and what is left.
WITH s AS (
  SELECT sku, max(TRY_CAST(regexp_extract(trim(stock, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS stock
  FROM productos GROUP BY sku
), c AS (
  SELECT * FROM (SELECT DISTINCT ON (cambio_id) * FROM ordenes_cambios)
  QUALIFY row_number() OVER (PARTITION BY orden_id, linea ORDER BY cambiado DESC, cambio_id DESC) = 1
), r AS (
  SELECT sku, sum(TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS units
  FROM c WHERE tipo <> 'baja' GROUP BY sku
)
SELECT s.sku, s.stock, CAST(coalesce(r.units, 0) AS BIGINT) AS reserved, CAST(s.stock - coalesce(r.units, 0) AS BIGINT) AS available
FROM s LEFT JOIN r ON s.sku = r.sku
