-- The ten best reviews and complaints for each phrase, by Okapi BM25 over all texts.
WITH f AS (
  SELECT DISTINCT hecho_id, lower(translate(descripcion, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU')) AS texto
  FROM hechos WHERE lower(trim(categoria, ' ')) IN ('reseña', 'queja') AND descripcion IS NOT NULL
), t AS (
  SELECT hecho_id, regexp_extract_all(texto, '\p{L}+') AS words, len(regexp_extract_all(texto, '\p{L}+')) AS l
  FROM f WHERE len(regexp_extract_all(texto, '\p{L}+')) > 0
), s AS (
  SELECT count(*) AS total, avg(l) AS a FROM t
), p AS (
  SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(translate(phrase, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')), '\p{L}+')) AS word
  FROM (VALUES ('pieza dañada'), ('envío tardó'), ('mal empaque')) AS v(phrase)
), u AS (
  SELECT word, hecho_id, l, count(*) AS uses FROM (SELECT hecho_id, l, unnest(words) AS word FROM t) GROUP BY ALL
), n AS (
  SELECT word, count(*) AS holding FROM u GROUP BY word
), r AS (
  SELECT phrase, hecho_id,
         round(sum(ln(1 + (total - holding + 0.5) / (holding + 0.5)) * 2.2 * uses / (uses + 0.3 + 0.9 * l / a)), 6) AS score
  FROM p JOIN u USING (word) JOIN n USING (word) CROSS JOIN s GROUP BY phrase, hecho_id
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, hecho_id) AS INT) AS rank, hecho_id, score
FROM r QUALIFY rank <= 10
