-- Category labels, one row per category and non-empty trimmed comma piece.
WITH pieces AS (
  SELECT categoria_id, trim(p.piece, ' ') AS label, p.i AS i
  FROM detalle_categoria,
       LATERAL (SELECT unnest(string_split(translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ',')) AS piece,
                       generate_subscripts(string_split(translate(categoria, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), ','), 1) AS i) p
  WHERE categoria IS NOT NULL
), kept AS (SELECT * FROM pieces WHERE label <> '')
SELECT categoria_id, CAST(row_number() OVER (PARTITION BY categoria_id ORDER BY i) AS INTEGER) AS position, label
FROM kept
