-- Periods in which each customer's values held, and what changed with each.
WITH v AS (
  SELECT * FROM (SELECT DISTINCT ON (version_id) * FROM cliente_versiones)
  QUALIFY row_number() OVER (PARTITION BY cliente_id, actualizado ORDER BY version_id DESC) = 1
), n AS (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY actualizado) AS k FROM v
), d AS (
  SELECT a.*, CASE WHEN b.k IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN a.cliente IS DISTINCT FROM b.cliente THEN 'cliente' END,
    CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
    CASE WHEN a.telefono IS DISTINCT FROM b.telefono THEN 'telefono' END,
    CASE WHEN a.metodo_pago IS DISTINCT FROM b.metodo_pago THEN 'metodo_pago' END,
    CASE WHEN a.numero_tarjeta IS DISTINCT FROM b.numero_tarjeta THEN 'numero_tarjeta' END,
    CASE WHEN a.direccion IS DISTINCT FROM b.direccion THEN 'direccion' END
  ], lambda x: x IS NOT NULL) END AS changed
  FROM n a LEFT JOIN n b ON a.cliente_id = b.cliente_id AND a.k = b.k + 1
)
SELECT cliente_id, actualizado AS valid_from,
       lead(actualizado) OVER (PARTITION BY cliente_id ORDER BY actualizado) AS valid_to,
       cliente, email, telefono, metodo_pago, numero_tarjeta, direccion, changed
FROM d WHERE k = 1 OR len(changed) > 0
