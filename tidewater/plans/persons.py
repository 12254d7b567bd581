"""Queries joining `person_lines` and `purchase_lines` (order lines) on their first field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import joins as J
from tidewater.sources.tables import read_table


def persons(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Person lines as (key, payload), empty lines skipped."""
    return J.keyed_lines(read_table(spark, data_dir, "person_lines"), keep=keep)


def orders(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines as (key, payload), empty lines skipped."""
    return J.keyed_lines(read_table(spark, data_dir, "purchase_lines"), keep=keep)


def mixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files as one text input without source labels."""
    return (read_table(spark, data_dir, "person_lines").select("value")
            .unionByName(read_table(spark, data_dir, "purchase_lines").select("value")))


def read_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person lines cut at the first comma into key and payload."""
    return persons(spark, data_dir, keep=("line_id",))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs of person and order lines with equal keys."""
    return J.join_keyed(persons(spark, data_dir), orders(spark, data_dir), "inner")


def join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its matching person lines, or a NULL person when there is none."""
    return J.join_keyed(persons(spark, data_dir), orders(spark, data_dir), "right")


def split_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and order lines from one mixed input, labelled by content."""
    return J.split_by_kind(mixed_lines(spark, data_dir))


def join_mixed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to persons from one mixed input, one formatted line per order and person."""
    kinds = J.split_by_kind(mixed_lines(spark, data_dir))
    person_side = kinds.filter(kinds.kind == J.PERSON)
    order_side = kinds.filter(kinds.kind == J.ORDER)
    return J.format_joined(J.join_keyed(person_side, order_side, "right"))


def orders_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per distinct person key, 0 for persons with none."""
    return J.orders_per_person(persons(spark, data_dir), orders(spark, data_dir))


def order_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have no person only because their key is written differently, with the person
    keys they may mean."""
    return J.order_key_repairs(persons(spark, data_dir), orders(spark, data_dir, keep=("line_id",)))


def persons_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person lines whose key matches no order line."""
    return J.persons_without_orders(persons(spark, data_dir, keep=("line_id",)), orders(spark, data_dir)) \
        .select("line_id", "key", "payload")
