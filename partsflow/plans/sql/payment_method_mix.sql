-- Per payment method: customers with it, orders, lines, revenue.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), m AS (SELECT DISTINCT cliente_id, lower(trim(metodo_pago, ' ')) AS metodo_pago FROM detalle_cliente),
h AS (SELECT metodo_pago, count(DISTINCT cliente_id) AS customers FROM m GROUP BY 1),
x AS (SELECT m.metodo_pago, count(DISTINCT orden_id) AS orders, count(*) AS lines,
             CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
      FROM l LEFT JOIN m ON l.cliente_id = m.cliente_id GROUP BY m.metodo_pago)
SELECT coalesce(x.metodo_pago, h.metodo_pago) AS metodo_pago, coalesce(h.customers, 0) AS customers,
       coalesce(x.orders, 0) AS orders, coalesce(x.lines, 0) AS lines, x.revenue
FROM x FULL JOIN h ON x.metodo_pago IS NOT DISTINCT FROM h.metodo_pago
