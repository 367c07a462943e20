-- Catalogue SKUs that no order line names, with tiers, largest stock, smallest category.
SELECT sku, count(*) AS tiers,
       max(TRY_CAST(regexp_extract(trim(stock, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS stock,
       min(categoria_id) AS categoria_id
FROM productos p
WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ordenes o WHERE o.sku = p.sku)
GROUP BY sku
