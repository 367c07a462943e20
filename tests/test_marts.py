"""Business tables on small built rows: orphans, NULL keys, empty dimensions and the
summary's counting rules."""

from __future__ import annotations

from partsflow.plans import marts

LINE_COLS = "orden_id string, sucursal_id string, cliente_id string, sku string, cantidad string, precio string, fecha_orden string, fecha_envio string, fecha_entrega string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_COLS)


def test_summary_counting_rules(spark):
    # Made-up order lines for the test.
    rows = [
        ("O1", "S", "C", "P1", "1", "10.5", "2021-01-01", None, None),
        ("O1", "S", "C", "P1", "2", "4.25", "2021-01-01", None, None),   # repeated SKU counts twice
        ("O1", "S", "C", None, "1", "1.0", "2021-01-01", None, None),    # NULL SKU: not counted, price summed
        ("O2", "S", "C", "P2", "1", "NA", "2021-01-02", None, None),     # all prices unreadable -> NULL
        ("O3", "S", "C", "P3", "1", "2", "2021-01-03", None, None),
        ("O3", "S", "C", "P3", "1", "3", "2021-01-04", None, None),      # two dates -> two rows
    ]
    got = {(r["orden_id"], r["fecha_orden"]): (r["numero_productos"], r["total_venta"]) for r in marts.order_summary(_lines(spark, rows)).collect()}
    assert got == {
        ("O1", "2021-01-01"): (2, 15.75),
        ("O2", "2021-01-02"): (1, None),
        ("O3", "2021-01-03"): (1, 2.0),
        ("O3", "2021-01-04"): (1, 3.0),
    }


def test_products_expanded_keeps_orphans_of_every_side(spark):
    # Made-up tiers, details and categories for the test, with orphans and NULL keys.
    tiers = spark.createDataFrame(
        [("P1", "x", "1 - 25", "9", "K1", "5"), ("P2", "x", "51+", "8", "K9", "agotado"), (None, "x", "1 - 25", "1", "K1", "1")],
        "sku string, nombre string, escala string, precio string, categoria_id string, stock string",
    )
    detail = spark.createDataFrame([("P1", "M", "X", "1999.0"), ("P3", "M", "Y", "NA"), (None, "M", "Z", "2000")],
                                   "sku string, marca string, modelo string, year string")
    cats = spark.createDataFrame([("K1", "Sedán, SUV"), ("K2", None), (None, "Nada")], "categoria_id string, categoria string")
    rows = [tuple(r) for r in marts.products_expanded(tiers, detail, cats).collect()]
    assert ("P1", "M", "X", 1999, "1 - 25", 1, 25, "K1", "Sedán, SUV", 5) in rows
    assert ("P2", None, None, None, "51+", None, None, "K9", None, None) in rows      # category missing
    assert ("P3", "M", "Y", None, None, None, None, None, None, None) in rows         # detail without tiers
    assert (None, None, None, None, None, None, None, "K2", None, None) in rows       # unused category
    assert len(rows) == 7                                                            # NULL keys never match


def test_orders_expanded_fan_out_and_empty_dimension(spark):
    # Made-up lines, customers and tiers for the test; the branch table is empty.
    lines = _lines(spark, [("O1", "S1", "C1", "P1", "72", "5.5", "2021-01-01", None, None),
                           ("O2", "S9", None, "P9", "x", "NA", "2021-01-01", None, None)])
    branches = spark.createDataFrame([], "sucursal_id string, sucursal string, direccion string, telefono string")
    customers = spark.createDataFrame([("C1", "Ana", "a@x", "1", "tarjeta", "1", "Calle 1, OAX 01234"),
                                       ("C1", "Ana", "b@x", "1", "tarjeta", "1", "Calle 2, OAX 01234")],
                                      "cliente_id string, cliente string, email string, telefono string, metodo_pago string, numero_tarjeta string, direccion string")
    tiers = spark.createDataFrame([("P1", "n", "1 - 25", "7", "K1", "3"), ("P1", "n", "26 - 50", "6", "K1", "3"), ("P1", "n", "51 - 75", "5", "K1", "3")],
                                  "sku string, nombre string, escala string, precio string, categoria_id string, stock string")
    detail = spark.createDataFrame([("P9", "M", "X", "2001")], "sku string, marca string, modelo string, year string")
    cats = spark.createDataFrame([("K1", "SUV")], "categoria_id string, categoria string")
    wide = marts.orders_expanded(lines, branches, customers, tiers, detail, cats)
    assert wide.columns == marts.ORDERS_EXPANDED_COLUMNS
    rows = wide.collect()
    assert sum(1 for r in rows if r["orden_id"] == "O1") == 6          # 3 tiers x 2 customer versions
    o2 = [r for r in rows if r["orden_id"] == "O2"]
    assert len(o2) == 1 and o2[0]["marca"] == "M" and o2[0]["escala"] is None and o2[0]["sucursal"] is None
    matched = marts.orders_expanded(lines, branches, customers, tiers, detail, cats, tier_matched=True).collect()
    assert sorted(r["escala"] for r in matched if r["orden_id"] == "O1") == ["51 - 75", "51 - 75"]
    assert [r["escala"] for r in matched if r["orden_id"] == "O2"] == [None]
