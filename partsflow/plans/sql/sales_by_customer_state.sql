-- Per customer home state: orders, customers, lines, revenue.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), cur AS (SELECT cliente_id, metodo_pago, translate(direccion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU') AS d FROM detalle_cliente),
tok AS (SELECT cliente_id, string_split(trim(string_split(d, ',')[-1], ' '), ' ') AS t FROM cur),
cs AS (SELECT DISTINCT cliente_id,
         nullif(upper(trim(array_to_string(t[1:len(t) - 1], ' '), ' ')), '') AS estado FROM tok)
SELECT cs.estado, count(DISTINCT l.orden_id) AS orders, count(DISTINCT l.cliente_id) AS customers,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN cs ON l.cliente_id = cs.cliente_id GROUP BY cs.estado
