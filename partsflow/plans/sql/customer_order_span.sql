-- Per customer id on the order lines: first/last date, orders, lines, revenue.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv)
SELECT cliente_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT orden_id) AS orders, count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM l WHERE cliente_id IS NOT NULL GROUP BY cliente_id
