-- Lines charged a unit price other than the list price of the tier holding their quantity.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), t AS (
  SELECT sku,
    TRY_CAST(regexp_extract(trim(string_split(escala, '-')[1], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS lo,
    TRY_CAST(regexp_extract(trim(string_split(escala, '-')[2], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hi,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS list_price
  FROM productos
), m AS (
  SELECT p.sku, p.units, min(t.list_price) AS list_price
  FROM (SELECT DISTINCT sku, units FROM l WHERE units IS NOT NULL AND price IS NOT NULL) p
  JOIN t ON p.sku = t.sku AND t.lo IS NOT NULL AND t.lo <= p.units AND (t.hi IS NULL OR p.units <= t.hi)
  GROUP BY p.sku, p.units HAVING count(DISTINCT t.list_price) = 1
), x AS (
  SELECT l.orden_id, l.sku, l.units, l.price, m.list_price,
         CAST(round(l.price * 100) AS HUGEINT) AS pc, CAST(round(m.list_price * 100) AS HUGEINT) AS lc
  FROM l JOIN m ON l.sku = m.sku AND l.units = m.units
  WHERE l.price IS NOT NULL AND l.price <> m.list_price
)
SELECT orden_id, sku, units, CAST(price AS DECIMAL(12,2)) AS price, CAST(list_price AS DECIMAL(12,2)) AS list_price,
       CAST(CAST(sign(pc - lc) * ((abs(pc - lc) * 20000 + lc) // (2 * lc)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS diff_pct
FROM x
