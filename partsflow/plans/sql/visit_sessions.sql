-- Visits: runs of a customer's site facts less than half an hour apart.
WITH f AS (
  SELECT DISTINCT hecho_id, cliente_id, fecha_hecho, lower(trim(categoria, ' ')) AS categoria FROM hechos_lotes
  WHERE cliente_id <> 'CL-000GENERAL' AND lower(trim(categoria, ' ')) IN ('visita', 'búsqueda', 'carrito', 'compra')
), g AS (
  SELECT *, coalesce(fecha_hecho - lag(fecha_hecho) OVER w >= INTERVAL 30 MINUTE, true) AS fresh FROM f WINDOW w AS (PARTITION BY cliente_id ORDER BY fecha_hecho, hecho_id)
), v AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY cliente_id ORDER BY fecha_hecho, hecho_id) AS visit FROM g)
SELECT cliente_id, min(fecha_hecho) AS started, max(fecha_hecho) AS ended, count(*) AS facts, count(*) FILTER (categoria = 'búsqueda') AS searches,
       count(*) FILTER (categoria = 'carrito') AS carts, count(*) FILTER (categoria = 'compra') AS purchases
FROM v GROUP BY cliente_id, visit
