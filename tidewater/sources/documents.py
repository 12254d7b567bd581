"""Document collections: a folder of JSON lines, one document per line, appended to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_documents(documents: DataFrame, collection: str, column: str = "value",
                     fmt: str = "text", options: dict[str, str] | None = None) -> str:
    """Append JSON documents to a collection and return where they went.

    By default a collection is a folder of JSON lines and each append gets a new folder of its
    own, so earlier documents are never touched. Another `fmt` (a document-store connector)
    receives one row per document with the JSON text in a `doc` column, appended with its
    `options`."""
    if fmt == "text":
        folder = f"{collection.rstrip('/')}/append-{uuid.uuid4().hex}"
        documents.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)
        return folder
    (documents.select(F.col(column).alias("doc")).write.format(fmt).options(**(options or {}))
     .mode("append").save(collection))
    return collection


def read_collection(spark: SparkSession, collection: str, fmt: str = "text",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Every document of a collection as JSON text (`doc string`), with no filter or order.
    With another `fmt`, a `doc` text column is used as is, and otherwise each row the connector
    returns is rendered as one JSON object."""
    if fmt == "text":
        return spark.read.option("recursiveFileLookup", "true").text(collection).select(F.col("value").alias("doc"))
    rows = spark.read.format(fmt).options(**(options or {})).load(collection)
    if "doc" in rows.columns and dict(rows.dtypes)["doc"] == "string":
        return rows.select("doc")
    return rows.select(F.to_json(F.struct(*rows.columns)).alias("doc"))
