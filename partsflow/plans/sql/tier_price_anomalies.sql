-- SKUs with unreadable tier rows or prices that do not fall as tiers rise.
WITH r AS (
  SELECT sku,
    TRY_CAST(regexp_extract(trim(string_split(escala, '-')[1], ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS lo,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price
  FROM productos
), s AS (
  SELECT sku, count(*) AS tier_rows, count(*) FILTER (WHERE lo IS NULL OR price IS NULL) AS unreadable_rows
  FROM r GROUP BY sku
), ok AS (SELECT * FROM r WHERE lo IS NOT NULL AND price IS NOT NULL),
b AS (SELECT a.sku, count(*) AS bad_pairs FROM ok a JOIN ok h ON a.sku = h.sku AND h.lo > a.lo AND h.price >= a.price GROUP BY a.sku)
SELECT s.sku, s.tier_rows, s.unreadable_rows, coalesce(b.bad_pairs, 0) AS bad_pairs
FROM s LEFT JOIN b ON s.sku = b.sku
WHERE s.unreadable_rows > 0 OR coalesce(b.bad_pairs, 0) > 0
