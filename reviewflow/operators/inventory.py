"""Which fields the review documents carry, so that a change of the undocumented feed is noticed."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.sources.raw import latest_loads

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
FIELDS = "array<struct<path: string, type: string, documents: bigint>>"


def fields_of(document: dict) -> set[tuple[str, str]]:
    """Every path inside a document with the type found there; ``[]`` stands for the elements of an array."""
    found, waiting = set(), [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, item) for key, item in value.items()]
        else:
            inner = [(f"{path}[]", item) for item in value]
        found.update((name, JSON_TYPES[type(item)]) for name, item in inner)
        waiting += [(name, item) for name, item in inner if isinstance(item, (dict, list))]
    return found


def count_fields(body: str) -> list[dict]:
    """In how many documents of a file each path and type occurs; nothing for a body that is no JSON array."""
    try:
        documents = json.loads(body)
    except (ValueError, RecursionError):
        return []
    counts = Counter()
    for document in documents if isinstance(documents, list) else []:
        if isinstance(document, dict):
            counts.update(fields_of(document))
    # A half of a surrogate pair can be written in JSON but is no text.
    return [{"path": path.encode("utf-8", "replace").decode(), "type": kind, "documents": n} for (path, kind), n in counts.items()]


def review_field_inventory(raw: DataFrame) -> DataFrame:
    """``path, type, documents, first_day, last_day``: every field of the latest load of each file.

    Paths are not known beforehand and may lie at any depth, so each file is read whole where it lies; only
    its counts are shuffled.
    """

    @F.arrow_udf(FIELDS)
    def fields(bodies: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("documents", pa.int64())]))
        return pa.array([count_fields(body.as_py()) for body in bodies], kind)

    counted = latest_loads(raw).select("partition_date", F.inline(fields("json_extract")))
    return counted.groupBy("path", "type").agg(
        F.sum("documents").alias("documents"), F.min("partition_date").alias("first_day"), F.max("partition_date").alias("last_day")
    )
