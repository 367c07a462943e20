-- Per dimension: lines with NULL key, orphan lines and keys, unused dimension keys.
WITH lk AS (
  SELECT 'sucursal' AS dimension, sucursal_id AS key FROM ordenes
  UNION ALL SELECT 'cliente', cliente_id FROM ordenes
  UNION ALL SELECT 'tier', sku FROM ordenes
  UNION ALL SELECT 'detalle', sku FROM ordenes
), dk AS (
  SELECT DISTINCT 'sucursal' AS dimension, sucursal_id AS key FROM detalle_sucursal WHERE sucursal_id IS NOT NULL
  UNION SELECT DISTINCT 'cliente', cliente_id FROM detalle_cliente WHERE cliente_id IS NOT NULL
  UNION SELECT DISTINCT 'tier', sku FROM productos WHERE sku IS NOT NULL
  UNION SELECT DISTINCT 'detalle', sku FROM detalle_productos WHERE sku IS NOT NULL
), per_key AS (SELECT dimension, key, count(*) AS n FROM lk GROUP BY ALL),
used AS (SELECT DISTINCT dimension, key FROM lk WHERE key IS NOT NULL)
SELECT d.dimension,
  (SELECT coalesce(sum(n), 0) FROM per_key p WHERE p.dimension = d.dimension AND p.key IS NULL)::BIGINT AS null_lines,
  (SELECT coalesce(sum(n), 0) FROM per_key p WHERE p.dimension = d.dimension AND p.key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dk WHERE dk.dimension = p.dimension AND dk.key = p.key))::BIGINT AS orphan_lines,
  (SELECT count(*) FROM per_key p WHERE p.dimension = d.dimension AND p.key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dk WHERE dk.dimension = p.dimension AND dk.key = p.key)) AS orphan_keys,
  (SELECT count(*) FROM dk WHERE dk.dimension = d.dimension
     AND NOT EXISTS (SELECT 1 FROM used u WHERE u.dimension = dk.dimension AND u.key = dk.key)) AS unused_keys
FROM (VALUES ('sucursal'), ('cliente'), ('tier'), ('detalle')) d(dimension)
