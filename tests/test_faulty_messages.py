"""Refused records and keys that name another row, against plain Python over the same messages."""

from collections import Counter

import pytest

from helpers import reader, rows_of
from tidemark.plans import decode_jobs

FIELDS = ("id", "first_name", "last_name", "email", "__op", "__source_ts_ms", "__lsn")


@pytest.mark.parametrize("case", ["sf0001", "odd"])
def test_refused_and_accepted_rows(spark, request, case, tmp_path):
    folder = request.getfixturevalue(case)
    record, refused, accepted = reader(folder), Counter(), Counter()
    for m in rows_of(folder, "relayed_messages"):
        r = record(m["value"])
        if r is not None:
            unknown = [name for name, value in r.items() if name not in FIELDS and value is not None]
            if unknown:
                refused[m["message_id"], r["id"], f"unknown_field:{unknown[0]}"] += 1
            else:
                accepted[tuple(r.get(c) for c in FIELDS)] += 1
    out = str(tmp_path / "out")
    assert Counter(tuple(r) for r in decode_jobs.rejected_rows_sink(spark, folder, out).collect()) == refused and refused
    assert Counter(tuple(r) for r in spark.read.parquet(f"{out}/table").select(*FIELDS).collect()) == accepted


@pytest.mark.parametrize("case", ["sf0001", "odd"])
def test_keys_that_do_not_name_their_row(spark, request, case):
    folder = request.getfixturevalue(case)
    record, expected = reader(folder), set()
    for m in rows_of(folder, "topic_messages"):
        value = record(m["value"])
        if m["topic"] != "dbserver1.inventory.customers" or value is None:
            continue
        key = record(m["key"])
        status = "missing_key" if m["key"] is None else "bad_key" if key is None else "mismatch" if key["id"] != value["id"] else None
        if status:
            expected.add((m["topic"], m["partition"], m["offset"], key and key["id"], value["id"], status))
    found = decode_jobs.key_value_consistency(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
