"""Column profile against a brute-force count over the collected rows, and the
clean/quarantine split adding up to the input."""

from __future__ import annotations

from conftest import data_dir
from partsflow.plans import quality
from partsflow.sources.exports import read_export


def _brute_profile(df):
    rows = df.collect()
    text = {f.name: f.dataType.simpleString() == "string" for f in df.schema.fields}
    out = {}
    for name in df.columns:
        values = [r[name] for r in rows]
        non_null = [v for v in values if v is not None]
        as_text = {str(v) if not isinstance(v, str) else v for v in non_null}
        out[name] = (
            len(values),
            len(values) - len(non_null),
            sum(1 for v in non_null if v == "") if text[name] else 0,
            len(as_text) if text[name] else len(set(non_null)),
            max((len(v) for v in non_null), default=None) if text[name] else None,
        )
    return out


def test_column_profile_matches_brute_force(spark):
    folder = data_dir("odd")
    for name in ["ordenes", "detalle_cliente", "hechos"]:
        df = read_export(spark, folder, name)
        got = {
            r["column_name"]: (r["rows"], r["null_count"], r["empty_count"], r["distinct_count"], r["max_chars"])
            for r in quality.column_profile(name, df).collect()
        }
        assert got == _brute_profile(df), name


def test_quarantine_and_clean_lines_add_up(spark, tmp_path):
    lines = read_export(spark, data_dir("odd"), "ordenes")
    target = str(tmp_path / "checked")
    quality.split_order_lines(lines, target)
    clean = quality.read_clean_lines(spark, target)
    held = quality.read_quarantined_lines(spark, target)
    assert clean.count() + held.count() == lines.count()
    assert held.where("size(reasons) = 0").count() == 0
    assert clean.unionByName(held.drop("reasons")).exceptAll(lines).count() == 0


def test_column_profile_counts_signed_zero_once(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, ""), (None, None), (1.5, "a")], "x double, s string")
    got = {r["column_name"]: tuple(r)[2:] for r in quality.column_profile("t", df).collect()}
    assert got["x"] == (4, 1, 0, 2, None)
    assert got["s"] == (4, 1, 1, 2, 1)


def test_lines_are_split_without_sorting_them(spark, tmp_path, monkeypatch):
    write, setting, seen = quality.storage.write_table, quality.OPEN_FILES_CONF, []
    monkeypatch.setattr(quality.storage, "write_table", lambda *a, **k: (seen.append(spark.conf.get(setting)), write(*a, **k)))
    before = spark.conf.get(setting)
    lines = spark.createDataFrame([("o", "s", "c", "p", n, "1", "2021-01-01", None, None) for n in ("1", "NA")], ", ".join(f"{c} string" for c in quality.ORDER_LINE_COLUMNS))
    quality.split_order_lines(lines, str(tmp_path / "split"))
    assert seen == ["2"] and spark.conf.get(setting) == before
    assert quality.read_clean_lines(spark, str(tmp_path / "split")).count() == 1
    assert quality.read_quarantined_lines(spark, str(tmp_path / "split")).count() == 1
