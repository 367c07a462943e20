"""Copies of customers, orders and facts for analysts, without personal data.

``cliente_token`` replaces the customer id everywhere: a keyed hash (HMAC-SHA256), the same
in every table and run with the same secret, and not to be linked to an id without it.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.fields import split_address
from partsflow.functions.text import curate_text
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import CUSTOMERS, FACTS, ORDER_LINES, read_export

#: Session setting with the secret. Spark redacts settings of such names in its logs.
SECRET_CONF = "spark.partsflow.maskingSecret"


def customer_token(secret: bytes):
    """Function from a column of customer ids to their tokens; NULL stays NULL.

    It runs in Python because a secret inside a built-in expression would be part of the
    query plan, which Spark shows and logs.
    """
    if not secret:
        raise ValueError("masking needs a secret that is not empty")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        tokens = {i: hmac.digest(secret, i.encode("utf-8"), "sha256").hex() for i in ids.dropna().unique()}
        return ids.map(tokens).astype(object).where(ids.notna(), None)

    return token


def masked_tables(customers: DataFrame, lines: DataFrame, facts: DataFrame, secret: bytes) -> dict[str, DataFrame]:
    """The masked copies by export name, each with as many rows as its original.

    Customers keep their payment method and state; facts lose their free text.
    """
    token = customer_token(secret)("cliente_id").alias("cliente_token")
    _, state, _ = split_address(curate_text(F.col("direccion")))

    def without_id(df: DataFrame) -> DataFrame:
        return df.select(*[token if c == "cliente_id" else F.col(c) for c in df.columns if c != "descripcion"])

    return {
        CUSTOMERS: customers.select(token, "metodo_pago", state.alias("estado")),
        ORDER_LINES: without_id(lines),
        FACTS: without_id(facts),
    }


def masked_customer_activity(customers: DataFrame, lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Each masked customer row with its order lines and distinct facts, by token alone."""
    per_lines = lines.groupBy("cliente_token").agg(F.count(F.lit(1)).alias("order_lines"))
    per_facts = (
        facts.select("cliente_token", "hecho_id").distinct()
        .groupBy("cliente_token").agg(F.count("hecho_id").alias("facts"))
    )
    return (
        customers.join(per_lines, "cliente_token", "left")
        .join(per_facts, "cliente_token", "left")
        .select(*customers.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("order_lines", "facts")])
    )


def publish_masked_tables(spark: SparkSession, source_dir: str, root: str, secret: bytes) -> DataFrame:
    """Write the masked copies to ``root/<export>`` and return the customers' activity."""
    originals = [read_export(spark, source_dir, name) for name in (CUSTOMERS, ORDER_LINES, FACTS)]
    written = {
        name: storage.write_and_read(spark, df, f"{root.rstrip('/')}/{name}")
        for name, df in masked_tables(*originals, secret).items()
    }
    return masked_customer_activity(written[CUSTOMERS], written[ORDER_LINES], written[FACTS])


def run_publish_masked_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish with the session's secret, or with a new random one that is then forgotten:
    its tokens still join the three tables, but not those of other runs."""
    configured = spark.conf.get(SECRET_CONF, None)
    secret = configured.encode("utf-8") if configured else secrets.token_bytes(32)
    return publish_masked_tables(spark, source_dir, output_root(spark, source_dir, "masked"), secret)
