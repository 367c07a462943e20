-- Units and revenue per body-style label reached through a line's SKU categories.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), pieces AS (
  SELECT categoria_id, trim(p.piece, ' ') AS label, p.i AS i
  FROM detalle_categoria,
       LATERAL (SELECT unnest(string_split(translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ',')) AS piece,
                       generate_subscripts(string_split(translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ','), 1) AS i) p
  WHERE categoria IS NOT NULL
), kept AS (SELECT * FROM pieces WHERE label <> ''), sl AS (
  SELECT DISTINCT t.sku, k.label FROM (SELECT DISTINCT sku, categoria_id FROM productos) t
  JOIN kept k ON t.categoria_id = k.categoria_id)
SELECT sl.label, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM l LEFT JOIN sl ON l.sku = sl.sku GROUP BY sl.label
