"""Keyed text lines: cut at the first comma, join on the key as exact text, format results.

Persons and orders arrive as `key, ...` lines. Keys are compared as text, so `1`, `01` and
`1 ` are three keys. The join is a plain equi-join: Catalyst picks broadcast or sort-merge from
sizes, and adaptive execution splits a key that holds a large share of the order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import split_once

PERSON = "person"
ORDER = "order"


def keyed_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                skip_empty: bool = True) -> DataFrame:
    """(keep..., key, payload): the text before the first comma and everything after it,
    nothing trimmed. A line with no comma is all key with a NULL payload."""
    key, payload = split_once(F.col(value))
    if skip_empty:
        lines = lines.filter(F.col(value) != "")
    return lines.select(*keep, key.alias("key"), payload.alias("payload"))


def person_kind(payload: Column) -> Column:
    """`person` when the payload's second character is an ASCII capital A-Z, else `order`."""
    return F.when(F.coalesce(F.substring(payload, 2, 1).rlike("^[A-Z]\\z"), F.lit(False)),
                  F.lit(PERSON)).otherwise(F.lit(ORDER))


def split_by_kind(mixed: DataFrame, value: str = "value") -> DataFrame:
    """Label each line of a mixed input as a person or an order line by its content."""
    keyed = keyed_lines(mixed, value, keep=(value,))
    return keyed.withColumn("kind", person_kind(F.col("payload")))


def join_keyed(persons: DataFrame, orders: DataFrame, how: str = "right") -> DataFrame:
    """Pair person and order payloads on equal keys: `right` keeps orders with no person,
    `inner` keeps matched pairs only. Columns key, person, order_line."""
    left = persons.select("key", F.col("payload").alias("person"))
    right = orders.select("key", F.col("payload").alias("order_line"))
    return left.join(right, "key", how).select("key", "person", "order_line")


def joined_line(person: Column, order_line: Column) -> Column:
    """person payload (`null` when none) + ` ,` + order field 2 + `,` + order field 1 + ` `.

    Order fields are the payload split on commas; a missing field prints `null` and further
    fields are dropped."""
    fields = F.split(order_line, ",")
    return F.concat(F.coalesce(person, F.lit("null")), F.lit(" ,"),
                    F.coalesce(F.get(fields, 1), F.lit("null")), F.lit(","),
                    F.coalesce(F.get(fields, 0), F.lit("null")), F.lit(" "))


def format_joined(joined: DataFrame) -> DataFrame:
    return joined.select("key", joined_line(F.col("person"), F.col("order_line")).alias("line"))


def orders_per_person(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines per distinct person key, 0 for persons with no order.

    Orders are counted per key first (partial aggregation), so a hot key is one row per task
    before the join."""
    per_key = orders.groupBy("key").agg(F.count(F.lit(1)).alias("orders"))
    keys = persons.select("key").distinct()
    return (keys.join(per_key, "key", "left")
            .select("key", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def persons_without_orders(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Person lines whose key matches no order line (anti-join on distinct order keys)."""
    return persons.join(orders.select("key").distinct(), "key", "left_anti")


def plain_key(key: Column) -> Column:
    """A key without outer spaces and tabs and without leading zeros; zeros only become `0`."""
    return F.regexp_replace(F.btrim(key, F.lit(" \t")), r"(?s)^0+(?=.)", "")


def order_key_repairs(persons: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Orders with no person of exactly their key, but with persons whose key has the same plain
    form: `keep` columns, key, and those person keys in byte order."""
    keys = persons.select("key").distinct()
    meant = (keys.withColumn("_plain", plain_key(F.col("key"))).filter(F.col("_plain") != "")
             .groupBy("_plain").agg(F.sort_array(F.collect_list("key")).alias("person_keys")))
    unmatched = orders.join(keys, "key", "left_anti").withColumn("_plain", plain_key(F.col("key")))
    return unmatched.join(meant, "_plain").select(*keep, "key", "person_keys")


def order_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows in UTF-8 byte order of the text key (`10` before `2`); a range-partitioned sort."""
    return df.orderBy(F.col(key).cast("string"))
