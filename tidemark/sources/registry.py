"""Schema registry held as a small table: (schema_id, subject, version, schema_json).

A registry holds one row per registered schema version, so its size is bounded by
how many schemas people register, not by how much data flows. Loading it collects
the rows to the driver so that decode and encode tasks get the schemas as a
broadcast variable. Lookups by id and by subject
and version read the same rows, so both always return the same schema text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), False),
        T.StructField("subject", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("schema_json", T.StringType(), False),
    ]
)


class RegistryError(RuntimeError):
    """The registry cannot be read or does not hold what a job needs."""


@dataclass(frozen=True)
class Registry:
    rows: tuple  # of (schema_id, subject, version, schema_json)
    _by_id: dict = field(default_factory=dict, compare=False, repr=False)

    @staticmethod
    def from_rows(rows) -> "Registry":
        rows = tuple(sorted((int(i), s, int(v), j) for i, s, v, j in rows))
        by_id: dict[int, str] = {}
        for i, _s, _v, j in rows:
            by_id.setdefault(i, j)
        return Registry(rows, by_id)

    def schemas_by_id(self) -> dict[int, str]:
        return dict(self._by_id)

    def by_id(self, schema_id: int) -> str | None:
        return self._by_id.get(schema_id)

    def by_subject_version(self, subject: str, version: int) -> tuple[int, str] | None:
        for i, s, v, j in self.rows:
            if s == subject and v == version:
                return i, j
        return None

    def latest(self, subject: str) -> tuple[int, str] | None:
        """(schema_id, schema_json) of the highest version of a subject."""
        best = None
        for i, s, v, j in self.rows:
            if s == subject and (best is None or v > best[0]):
                best = (v, i, j)
        return None if best is None else (best[1], best[2])

    def latest_id(self, subject: str) -> int | None:
        hit = self.latest(subject)
        return None if hit is None else hit[0]

    def latest_ids(self, suffix: str) -> dict[str, int]:
        """Map of subject name without ``suffix`` to its highest version's id."""
        out: dict[str, tuple[int, int]] = {}
        for i, s, v, _j in self.rows:
            if s.endswith(suffix):
                topic = s[: -len(suffix)]
                if topic not in out or v > out[topic][0]:
                    out[topic] = (v, i)
        return {t: i for t, (_v, i) in out.items()}

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), REGISTRY_SCHEMA)


def load_registry(df: DataFrame) -> Registry:
    """Collect a registry table, failing if it is unreadable."""
    try:
        rows = df.select("schema_id", "subject", "version", "schema_json").collect()
    except Exception as e:
        raise RegistryError(f"schema registry is unreadable: {e}") from e
    # Rows equal in (subject, version) are copies; keep one of each.
    clean = {}
    for r in rows:
        t = tuple(r)
        if None not in t:
            clean.setdefault((t[0], t[1], t[2]), t)
    return Registry.from_rows(clean.values())
