-- Each customer's orders in time order with the running total spent so far.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), fd AS (SELECT orden_id, min(order_date) AS first_date FROM l GROUP BY 1),
co AS (SELECT cliente_id, orden_id, CAST(sum(amount) AS DECIMAL(18,2)) AS order_revenue
       FROM l WHERE cliente_id IS NOT NULL GROUP BY 1, 2)
SELECT co.cliente_id, co.orden_id,
       CAST(row_number() OVER w AS INTEGER) AS seq, co.order_revenue,
       CAST(coalesce(sum(co.order_revenue) OVER w, 0) AS DECIMAL(18,2)) AS running_revenue
FROM co JOIN fd USING (orden_id)
WINDOW w AS (PARTITION BY co.cliente_id ORDER BY fd.first_date ASC NULLS LAST, co.orden_id ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
