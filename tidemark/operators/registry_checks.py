"""Schema evolution checks over a registry table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import avro

_RESULT = T.StructType([T.StructField("compatible", T.BooleanType()), T.StructField("reason", T.StringType())])


def _check(readers: pa.Array, writers: pa.Array) -> pa.Array:
    ok, why = [], []
    for r, w in zip(readers.to_pylist(), writers.to_pylist()):
        try:
            good, field = avro.can_read(avro.parse_schema(r), avro.parse_schema(w))
        except avro.AvroSchemaError as e:
            good, field = False, str(e)
        ok.append(good)
        why.append(None if good else field)
    return pa.StructArray.from_arrays([pa.array(ok, pa.bool_()), pa.array(why, pa.string())], names=["compatible", "reason"])


def compatibility(registry: DataFrame) -> DataFrame:
    """One row per (subject, version) that has a lower version: can this version read the previous one?

    Avro resolution rules: reader fields missing in the writer need a default,
    shared fields need equal or promotable types; the reason is the first failing
    field. The registry is small; the window runs per subject.
    """
    w = Window.partitionBy("subject").orderBy("version")
    pairs = registry.select(
        "subject", "version", F.col("schema_json").alias("reader"), F.lag("schema_json").over(w).alias("writer")
    ).where(F.col("writer").isNotNull())
    check = F.arrow_udf(_check, _RESULT)
    return pairs.select("subject", "version", check("reader", "writer").alias("r")).select(
        "subject", "version", "r.compatible", "r.reason"
    )
