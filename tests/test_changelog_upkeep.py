"""Retention, backfills and exports against plain Python over the same rows."""

import pytest

from helpers import reader, rows_of
from tidemark.plans import changelog_upkeep

FIELDS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")


@pytest.mark.parametrize("case", ["sf0001", "odd"])
def test_retention_keeps_recent_changes_and_last_states(spark, request, case, tmp_path):
    folder = request.getfixturevalue(case)
    rows = {tuple(r[c] for c in FIELDS) for r in rows_of(folder, "changelog")}
    places = [r[6] for r in rows if r[6] is not None]
    position, last, expected = (min(places) + max(places)) // 2, {}, set()
    low = lambda x: (0,) if x is None else (1, x)
    for r in rows:
        if r[0] is None or r[6] is None or r[6] > position:
            expected.add(r)
        else:
            key = (r[6], [None, "r", "c", "u", "d"].index(r[4]), low(r[1]), low(r[2]), low(r[3]), low(r[5]))
            last[r[0]] = max(last.get(r[0], (key, r)), (key, r), key=lambda x: x[0])
    expected |= {r for _, r in last.values() if r[4] != "d"}
    found = [tuple(r) for r in changelog_upkeep.changelog_retention(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
    # A second run at the same position changes nothing.
    spark.createDataFrame(found, spark.read.parquet(f"{folder}/changelog.parquet").select(*FIELDS).schema).write.parquet(str(tmp_path / "changelog.parquet"))
    assert {tuple(r) for r in changelog_upkeep.changelog_retention(spark, str(tmp_path), position).collect()} == expected


def test_backfilled_phone(spark, sf0001, tmp_path):
    record, phones = reader(sf0001), {}
    for m in sorted(rows_of(sf0001, "clean_messages"), key=lambda m: (m["partition"], m["offset"])):
        r = record(m["value"])
        phones[r["id"], r["__lsn"], r["__op"]] = r.get("phone")
    expected = sorted((*(r[c] for c in FIELDS), phones.get((r["id"], r["__lsn"], r["__op"])) or "") for r in rows_of(sf0001, "clean_changelog"))
    found = changelog_upkeep.changelog_backfill_column(spark, sf0001).collect()
    assert sorted((*r[:7], r["phone"] or "") for r in found) == expected and any(r["phone"] for r in found)
    for name in ("clean_messages", "schema_registry"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{sf0001}/clean_changelog.parquet").selectExpr(
        *[c for c in FIELDS if c != "email"], "nullif(email, email) email").write.parquet(str(tmp_path / "clean_changelog.parquet"))
    with pytest.raises(Exception, match="without email"):
        changelog_upkeep.changelog_backfill_column(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize("case", ["sf0001", "odd"])
def test_export_at_a_common_position(spark, request, case, tmp_path):
    folder = request.getfixturevalue(case)
    record, ends, last = reader(folder), {}, {}
    records = [(m, record(m["value"])) for m in rows_of(folder, "topic_messages")]
    records = [(m, r) for m, r in records if r and r.get("id") is not None and r.get("__lsn") is not None]
    for m, r in records:
        ends[m["topic"]] = max(ends.get(m["topic"], 0), r["__lsn"])
    for m, r in records:
        if r["__lsn"] <= min(ends.values()):
            key = m["topic"], r["id"]
            last[key] = max(last.get(key, ((-1,), None)), ((r["__lsn"], m["partition"], m["offset"]), r["__op"]), key=lambda x: x[0])
    expected = {(*key, *place) for key, (place, op) in last.items() if op != "d"}
    out = str(tmp_path / "export")
    found = changelog_upkeep.consistent_table_export(spark, folder, out).select("topic", "id", "__lsn", "partition", "offset").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert spark.read.parquet(f"{out}/position").first()[0] == min(ends.values())
    for topic in ends:
        assert {r["id"] for r in spark.read.parquet(f"{out}/tables/{topic}").collect()} == {r[1] for r in expected if r[0] == topic}
