-- Lines, units and revenue per quantity tier holding each line's quantity.
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv), b AS (
  SELECT DISTINCT sku,
    TRY_CAST(regexp_extract(trim(string_split(escala, '-')[1], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS lo,
    TRY_CAST(regexp_extract(trim(string_split(escala, '-')[2], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hi
  FROM productos
), m AS (
  SELECT l.units, l.amount, b.lo, b.hi FROM l
  LEFT JOIN (SELECT * FROM b WHERE lo IS NOT NULL) b
    ON l.sku = b.sku AND l.units IS NOT NULL AND b.lo <= l.units AND (b.hi IS NULL OR l.units <= b.hi)
)
SELECT lo AS escala_min, hi AS escala_max, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM m GROUP BY lo, hi
