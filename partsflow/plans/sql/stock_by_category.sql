-- Units in stock per category, each SKU once.
WITH s AS (
  SELECT sku, max(TRY_CAST(regexp_extract(trim(stock, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS stock
  FROM productos GROUP BY sku
), sc AS (SELECT DISTINCT sku, categoria_id FROM productos),
pc AS (SELECT sc.categoria_id, count(DISTINCT sc.sku) AS skus, CAST(sum(s.stock) AS BIGINT) AS stock
       FROM sc LEFT JOIN s ON sc.sku = s.sku GROUP BY sc.categoria_id)
SELECT pc.categoria_id, pc.skus, pc.stock, c.categoria_id IS NOT NULL AS known,
       translate(c.categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS categoria
FROM pc LEFT JOIN detalle_categoria c ON pc.categoria_id = c.categoria_id
