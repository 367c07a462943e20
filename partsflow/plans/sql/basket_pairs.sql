-- Pairs of different SKUs in the same order, held by three or more orders.
WITH b AS (SELECT DISTINCT orden_id, sku FROM ordenes WHERE sku IS NOT NULL),
n AS (SELECT count(DISTINCT orden_id) AS baskets FROM b)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders, CAST(count(*) AS DOUBLE) / n.baskets AS support
FROM b x JOIN b y ON x.orden_id = y.orden_id AND x.sku < y.sku, n
GROUP BY x.sku, y.sku, n.baskets HAVING count(*) >= 3
