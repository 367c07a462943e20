-- Per month: distinct customers visiting, searching, adding to cart and buying.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(trim(categoria, ' ')) AS categoria, fecha_hecho, cliente_id FROM hechos
), s AS (
  SELECT DISTINCT CAST(date_trunc('month', fecha_hecho) AS DATE) AS month, categoria, cliente_id
  FROM f WHERE cliente_id IS NOT NULL AND categoria IN ('visita', 'búsqueda', 'carrito', 'compra')
)
SELECT month,
       count(*) FILTER (WHERE categoria = 'visita') AS visitors,
       count(*) FILTER (WHERE categoria = 'búsqueda') AS searchers,
       count(*) FILTER (WHERE categoria = 'carrito') AS carters,
       count(*) FILTER (WHERE categoria = 'compra') AS buyers,
       CASE WHEN count(*) FILTER (WHERE categoria = 'visita') > 0
            THEN CAST(count(*) FILTER (WHERE categoria = 'compra') AS DOUBLE) / count(*) FILTER (WHERE categoria = 'visita') END AS purchase_rate
FROM s GROUP BY month
