"""The flattening chain on hand-built envelopes, including odd ones."""

from pyspark.sql import types as T

from tidemark.operators import capture, envelope

ROW = T.StructType([T.StructField(c, T.LongType() if c == "id" else T.StringType()) for c in
                    ("id", "first_name", "last_name", "email", "phone")])
SOURCE = T.StructType([T.StructField("name", T.StringType()), T.StructField("schema", T.StringType()),
                       T.StructField("table", T.StringType()), T.StructField("ts_ms", T.LongType()),
                       T.StructField("lsn", T.LongType())])
ENVELOPE = T.StructType([
    T.StructField("key", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("value", T.StructType([
        T.StructField("before", ROW), T.StructField("after", ROW), T.StructField("source", SOURCE),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])),
])


def env(key, before, after, op, lsn, ts=1000, schema="inventory"):
    return ((key,), (before, after, ("dbserver1", schema, "customers", ts, lsn), op, ts + 5))


# Made-up envelopes: a create, an update that sets email to null, a key-only delete
# (empty strings), its tombstone, an update without before image, a delete without
# any image, and an event of another schema.
ENVELOPES = [
    env(1, None, (1, "Ann", "Lee", "a@x", None), "c", 10),
    env(1, (1, "Ann", "Lee", "a@x", None), (1, "Ann", "Lee", None, None), "u", 20),
    env(1, (1, "", "", "", None), None, "d", 30),
    ((1,), None),
    env(2, None, (2, " Bo ", "KIM", "b@x", "555"), "u", 40),
    env(3, None, None, "d", 50),
    env(4, None, (4, "Cy", "Ng", "c@x", None), "r", 60, schema="legacy"),
]


def test_flatten_keeps_whole_images(spark):
    df = spark.createDataFrame(ENVELOPES, ENVELOPE)
    got = sorted((tuple(r) for r in envelope.flatten(df).select(
        "id", "first_name", "last_name", "email", "phone", "__op", "__lsn", "__source_ts_ms").collect()),
        key=lambda r: r[6])
    assert got == [
        (1, "Ann", "Lee", "a@x", None, "c", 10, 1000),
        (1, "Ann", "Lee", None, None, "u", 20, 1000),
        (1, "", "", "", None, "d", 30, 1000),
        (2, " Bo ", "KIM", "b@x", "555", "u", 40, 1000),
        (3, None, None, None, None, "d", 50, 1000),
        (4, "Cy", "Ng", "c@x", None, "r", 60, 1000),
    ]
    assert "__deleted" not in envelope.flatten(df).columns


def test_rewrite_marks_deletes_and_unwrap_skips_them(spark):
    df = envelope.drop_tombstones(spark.createDataFrame(ENVELOPES, ENVELOPE))
    marks = sorted((r["id"], r["__deleted"]) for r in envelope.rewrite_deletes(df).collect())
    assert marks == [(1, "false"), (1, "false"), (1, "true"), (2, "false"), (3, "true"), (4, "false")]
    assert sorted(r["id"] for r in envelope.unwrap(df).collect()) == [1, 1, 2, 4]


def test_route_and_validation(spark):
    df = envelope.drop_tombstones(spark.createDataFrame(ENVELOPES, ENVELOPE))
    topics = sorted({r[0] for r in df.select(envelope.route_topic(df)).collect()})
    assert topics == ["dbserver1.inventory.customers", "dbserver1.legacy.customers"]
    status = sorted((r["lsn"], r["s"]) for r in df.select(
        df["value.source.lsn"].alias("lsn"), envelope.validation_status().alias("s")).collect())
    assert status == [(10, "ok"), (20, "ok"), (30, "ok"), (40, "ok"), (50, "missing_before"), (60, "ok")]


def test_diff_of_made_up_versions(spark):
    # Made-up table versions: an unchanged row, a trailing-space change, a delete and a create.
    cols = "id bigint, first_name string, last_name string, email string, phone string"
    old = spark.createDataFrame([(1, "a", "b", "c", None), (2, "x", "y", "z", None), (3, "p", "q", "r", "1")], cols)
    new = spark.createDataFrame([(1, "a", "b", "c", None), (2, "x", "y", "z ", None), (4, "n", "e", "w", None)], cols)
    got = sorted((r["id"], r["tombstone"], r["op"]) for r in capture.diff(old, new, ts_ms=5, lsn=9).collect())
    assert got == [(2, False, "u"), (3, False, "d"), (3, True, None), (4, False, "c")]


def test_diff_events_flatten_like_connector_envelopes(spark):
    # Made-up table versions: one update, one delete, one create.
    cols = "id bigint, first_name string, last_name string, email string, phone string"
    old = spark.createDataFrame([(1, "a", "b", "c", None), (3, "p", "q", "r", "1")], cols)
    new = spark.createDataFrame([(1, "a", "B", "c", None), (4, "n", "e", "w", None)], cols)
    events = capture.diff(old, new, ts_ms=5, lsn=9)
    env_df = capture.to_envelopes(events, "dbserver1", "inventory", "customers")
    assert env_df.where("value IS NULL").count() == 1
    got = sorted((r["id"], r["last_name"], r["__op"]) for r in envelope.flatten(env_df).collect())
    assert got == [(1, "B", "u"), (3, "q", "d"), (4, "e", "c")]
