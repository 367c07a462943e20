"""Removing the personal data of customers who have been inactive for long.

A customer stays while any order, order change, business fact or change of their data dates from
``since`` or later. Everyone else is expired: their rows leave the customer tables, and their order
lines and facts stay without the customer id and the facts' free text, so sales figures don't change.

The tables written have the names and columns of the exports, so any job can read their folder,
this one included. All six become current together, at ``<root>/current``. Tables they replace move to
``<root>/replaced``: those, and the exports themselves, still hold what was removed. The job deletes
neither; whoever owns the storage has to, or the data isn't gone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date
from partsflow.plans.curation import for_each_table
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import (
    CUSTOMER_VERSIONS, CUSTOMERS, FACT_LOADS, FACTS, ORDER_CHANGES, ORDER_LINES, read_export, table_path,
)

ACTIVE_SINCE = dt.date(2020, 1, 1)
#: Column that dates a customer's activity; the customer list has none.
ACTIVITY = {
    ORDER_LINES: "fecha_orden", ORDER_CHANGES: "cambiado", FACTS: "fecha_hecho", FACT_LOADS: "fecha_hecho",
    CUSTOMER_VERSIONS: "actualizado",
}
#: Tables whose rows go with the customer, and columns that other tables lose.
DELETED_FROM = (CUSTOMERS, CUSTOMER_VERSIONS)
CLEARED = {ORDER_LINES: ["cliente_id"], ORDER_CHANGES: ["cliente_id"], FACTS: ["cliente_id", "descripcion"], FACT_LOADS: ["cliente_id", "descripcion"]}
TABLES = (*DELETED_FROM, *CLEARED)
REPORT_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_cleared bigint, customers_left bigint"


def _recent(name: str, since: dt.date) -> Column:
    """Whether a row of the table ``name`` keeps its customer active by itself; never NULL."""
    if name not in ACTIVITY:
        return F.lit(False)
    when = F.col(ACTIVITY[name])
    return F.coalesce((iso_date(when) if name == ORDER_LINES else when) >= F.lit(since), F.lit(False))


def active_customers(tables: Mapping[str, DataFrame], since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """``cliente_id`` of every customer with activity from ``since`` on. Unreadable order dates don't count."""
    def active_in(name: str) -> DataFrame:
        return tables[name].where(_recent(name, since)).select("cliente_id")

    return reduce(DataFrame.unionByName, map(active_in, ACTIVITY)).where("cliente_id IS NOT NULL").distinct()


def without_expired(name: str, table: DataFrame, active: DataFrame, since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """``table`` without the data of customers that ``active`` lacks. Rows without a customer stay as they are.

    So do rows from ``since`` on, as they make their customer active. Only the others are looked up
    and, where there are many customers, shuffled for that.
    """
    settled = _recent(name, since) | F.col("cliente_id").isNull()
    marked = table.where(~settled).join(active.withColumn("_active", F.lit(True)), "cliente_id", "left")
    stays = F.col("_active").isNotNull()
    if name in DELETED_FROM:
        rest = marked.where(stays).select(*table.columns)
    else:
        rest = marked.select(*[F.when(stays, F.col(c)).alias(c) if c in CLEARED[name] else c for c in table.columns])
    return table.where(settled).unionByName(rest)


def expire_inactive_customers(spark: SparkSession, source_dir: str, root: str, since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """Write the six tables of ``source_dir`` anew under ``root`` and report what each lost.

    ``source_dir`` may be ``<root>/current`` itself. A stopped run changes nothing for readers.
    """
    tables = {name: read_export(spark, source_dir, name) for name in TABLES}
    base = root.rstrip("/")
    unfinished = f"{base}/unfinished/{uuid.uuid4().hex}"
    active = storage.write_and_read(spark, active_customers(tables, since), f"{unfinished}-active")

    def rewrite(name: str) -> tuple[str, int, int, int, int]:
        measures = [F.count(F.lit(1)), F.count("cliente_id")]
        rows, named = tables[name].agg(*measures).first()
        written = storage.write_and_read(spark, without_expired(name, tables[name], active, since), table_path(unfinished, name))
        rows_left, named_left, customers = written.agg(*measures, F.count_distinct("cliente_id")).first()
        return (name, rows, rows - rows_left, 0 if name in DELETED_FROM else named - named_left, customers)

    report = for_each_table(rewrite, list(TABLES))
    number = max(storage.numbered_folders(spark, f"{base}/replaced", ""), default=0) + 1
    storage.switch_folder(spark, unfinished, f"{base}/current", f"{base}/replaced/{number:08d}")
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_expire_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the retention period to the exports in ``source_dir``."""
    return expire_inactive_customers(spark, source_dir, output_root(spark, source_dir, "retention"))
