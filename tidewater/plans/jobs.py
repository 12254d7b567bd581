"""Standalone jobs with file inputs and outputs, runnable from the command line:

    python -m tidewater.plans.jobs word-count OUTPUT INPUT [INPUT ...]
    python -m tidewater.plans.jobs person-order-join PERSONS ORDERS OUTPUT
    python -m tidewater.plans.jobs record-store-flush DATA_DIR OUTPUT [MAX_ROWS_PER_FILE]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins as J
from tidewater.operators import records as R
from tidewater.operators import text as T
from tidewater.sources.records import record_index, write_records
from tidewater.sources.tables import read_table
from tidewater.sources.text import read_key_value_text, read_lines, write_key_value_text

DEFAULT_MAX_ROWS_PER_FILE = 10_000


def word_count_job(spark: SparkSession, inputs: list[str], output: str) -> DataFrame:
    """Count whitespace-delimited words of text files and write `word<TAB>n` lines in UTF-8 byte
    order of the word. Returns the written files read back (word, n)."""
    counts = T.word_count(read_lines(spark, *inputs), "value")
    write_key_value_text(counts, output, "word", "n")
    back = read_key_value_text(spark, output, "word", "n")
    return back.select("word", F.col("n").cast("bigint").alias("n"))


def person_order_join(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Right outer join of order lines to person lines on the first field, one formatted line
    per order and matching person (key, line)."""
    return J.format_joined(J.join_keyed(J.keyed_lines(persons), J.keyed_lines(orders), "right"))


def person_order_join_job(spark: SparkSession, persons_path: str, orders_path: str, output: str) -> DataFrame:
    """Join two line files and write `key<TAB>line` in UTF-8 byte order of the key. A line ends at
    a line feed and nothing of it is trimmed.

    Returns the joined rows; they are checkpointed first so the files and the result come from
    one computation."""
    joined = person_order_join(*(read_lines(spark, path, line_end="\n") for path in (persons_path, orders_path)))
    joined = joined.checkpoint()
    write_key_value_text(joined, output, "key", "line")
    return joined


def record_store_flush(spark: SparkSession, requests: DataFrame, output: str,
                       max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> DataFrame:
    """Apply all writes, keep each key's last value, and export the store.

    Writes `output/rejected` (quarantined requests), `output/records` (JSON lines, at most
    `max_rows_per_file` per file) and `output/index` (key to file). Returns key, value, writes."""
    parsed = R.with_write_entries(requests).persist()
    try:
        parsed.filter(F.col("entries").isNull()).drop("entries").write.mode("errorifexists").parquet(f"{output}/rejected")
        state = R.latest_records(R.writes_from_entries(parsed)).select("key", "value", "writes").checkpoint()
    finally:
        parsed.unpersist()
    write_records(state, f"{output}/records", max_rows_per_file)
    record_index(spark, f"{output}/records").write.mode("errorifexists").parquet(f"{output}/index")
    return state


def main(argv: list[str], spark: SparkSession | None = None) -> int:
    """Command-line entry point; see the module docstring."""
    command, *args = argv
    own = spark is None
    if own:
        from tidewater.session import build_session
        spark = build_session(f"tidewater-{command}")
    if command == "word-count":
        word_count_job(spark, args[1:], args[0]).count()
    elif command == "person-order-join":
        person_order_join_job(spark, args[0], args[1], args[2]).count()
    elif command == "record-store-flush":
        limit = int(args[2]) if len(args) > 2 else DEFAULT_MAX_ROWS_PER_FILE
        record_store_flush(spark, read_table(spark, args[0], "put_requests"), args[1], limit).count()
    else:
        raise SystemExit(f"unknown job {command}")
    if own:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
