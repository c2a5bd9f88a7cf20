"""Change-envelope transforms: the flattening chain a capture connector applies.

An envelope row has ``key`` (struct of key columns) and ``value`` (struct of
before, after, source, op, ts_ms), or a null ``value`` for a tombstone. The chain
is: drop tombstones, choose the row image (the old image for deletes, rewritten
with a ``__deleted`` marker), copy metadata fields into the row, drop fields.
Every step is a narrow projection or filter, so the whole chain fuses into one
whole-stage-codegen stage next to the scan.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_FIELDS = ("id", "first_name", "last_name", "email", "phone")
VALID_OPS = ("r", "c", "u", "d")


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Remove null-valued messages; the delete events themselves stay."""
    return df.where(F.col("value").isNotNull())


def unwrap(df: DataFrame, fields: Sequence[str] = ROW_FIELDS) -> DataFrame:
    """Replace each envelope with its after image; deletes and tombstones give no row."""
    return df.where(F.col("value").isNotNull() & F.col("value.after").isNotNull()).select(
        *[F.col(f"value.after.{f}").alias(f) for f in fields]
    )


def row_image(key_fields: Sequence[str] = ("id",)) -> Column:
    """The whole before image for deletes, else the whole after image.

    Never mixed field by field, so an update that sets a column to null keeps
    the null.
    """
    return F.when(F.col("value.op") == "d", F.col("value.before")).otherwise(F.col("value.after"))


def rewrite_deletes(
    df: DataFrame, fields: Sequence[str] = ROW_FIELDS, key_fields: Sequence[str] = ("id",), marker: str = "__deleted"
) -> DataFrame:
    """One row per envelope from its image, plus ``__deleted`` = 'true' for deletes.

    A missing image keeps the key from the envelope key and nulls elsewhere.
    Tombstones should be dropped first; they have no image and no op.
    """
    img = row_image(key_fields)
    cols = []
    for f in fields:
        if f in key_fields:
            cols.append(F.when(img.isNull(), F.col(f"key.{f}")).otherwise(img[f]).alias(f))
        else:
            cols.append(img[f].alias(f))
    deleted = F.when(F.col("value.op") == "d", F.lit("true")).otherwise(F.lit("false"))
    return df.select(*cols, deleted.alias(marker), F.col("value").alias("__envelope"))


def metadata_columns(add_fields: Iterable[str]) -> list[Column]:
    """Columns for the connector's ``add.fields`` setting.

    ``op`` and ``ts_ms`` name envelope fields; ``source.x`` and any other bare name
    name fields of ``source``. The output name is ``__`` plus the name as spelled,
    with dots turned into underscores, so 'source.ts_ms' gives ``__source_ts_ms``
    and 'lsn' gives ``__lsn``.
    """
    out = []
    for name in add_fields:
        if name in ("op", "ts_ms"):
            path = f"__envelope.{name}"
        elif name.startswith("source."):
            path = f"__envelope.source.{name.split('.', 1)[1]}"
        else:
            path = f"__envelope.source.{name}"
        out.append(F.col(path).alias("__" + name.replace(".", "_")))
    return out


def flatten(
    df: DataFrame,
    fields: Sequence[str] = ROW_FIELDS,
    key_fields: Sequence[str] = ("id",),
    drop_tombstones_first: bool = True,
    add_fields: Sequence[str] = ("source.ts_ms", "op", "lsn"),
    drop: Sequence[str] = ("__deleted",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """The full chain: tombstones out, deletes rewritten, metadata in, fields dropped.

    ``keep`` names envelope-level columns (for example ``topic``) to carry along.
    """
    src = drop_tombstones(df) if drop_tombstones_first else df
    img = row_image(key_fields)
    cols = []
    for f in fields:
        if f in key_fields:
            cols.append(F.when(img.isNull(), F.col(f"key.{f}")).otherwise(img[f]).alias(f))
        else:
            cols.append(img[f].alias(f))
    rows = src.select(
        *[F.col(k) for k in keep],
        *cols,
        F.when(F.col("value.op") == "d", F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
        F.col("value").alias("__envelope"),
    )
    rows = rows.select("*", *metadata_columns(add_fields)).drop("__envelope")
    return drop_fields(rows, drop)


def add_metadata(df: DataFrame, add_fields: Sequence[str] = ("source.ts_ms", "op", "lsn")) -> DataFrame:
    """Key plus the metadata columns of each non-tombstone envelope."""
    src = drop_tombstones(df).select(F.col("key.id").alias("id"), F.col("value").alias("__envelope"))
    return src.select("id", *metadata_columns(add_fields))


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named top-level fields; names that are not present are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def route_topic(df: DataFrame) -> Column:
    """Topic name server.schema.table of an envelope, joined exactly as stored; null when a part is missing."""
    return F.concat(
        F.col("value.source.name"), F.lit("."), F.col("value.source.schema"), F.lit("."), F.col("value.source.table")
    )


def validation_status(key_field: str = "id") -> Column:
    """First failing envelope rule, or 'ok'."""
    op = F.col("value.op")
    img = row_image()
    return (
        F.when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when(op.isin("r", "c", "u") & F.col("value.after").isNull(), F.lit("missing_after"))
        .when((op == "d") & F.col("value.before").isNull(), F.lit("missing_before"))
        .when(~img[key_field].eqNullSafe(F.col(f"key.{key_field}")), F.lit("key_mismatch"))
        .when(F.col("value.source.lsn").isNull(), F.lit("missing_lsn"))
        .when(F.col("value.source.ts_ms").isNull(), F.lit("missing_ts"))
        .otherwise(F.lit("ok"))
    )
