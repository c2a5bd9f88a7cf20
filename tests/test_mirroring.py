"""Gapless offsets: the mirror of a cluster, and topics that capture jobs publish."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import norm
from tidemark.operators import topics
from tidemark.operators.sequence import prior_sums
from tidemark.plans import mirroring


def test_prior_sums_across_ranges(spark):
    rows = [(k % 3 if k < 900 else 7, k, k % 5) for k in range(3000)] + [(None, 1, 2), (None, 2, 3)]
    found = prior_sums(spark.createDataFrame(rows, "g int, at int, w int"), ["g"], ["at"], "w", "before").collect()
    sums = defaultdict(int)
    for g, at, w in sorted(rows, key=lambda r: (r[0] is None, r)):
        assert (g, at, w, sums[g]) in {tuple(r) for r in found if r["g"] == g and r["at"] == at}
        sums[g] += w
    assert len(found) == len(rows)


def expected(folder):
    messages = {(m["topic"], m["partition"], m["offset"]): m for m in pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()}
    logs = defaultdict(list)
    for topic, partition, offset in sorted(messages):
        logs[topic, partition].append(offset)
    copied = {(t, p, k, o, *(norm(messages[t, p, o][c]) for c in ("key", "value", "timestamp"))) for (t, p), log in logs.items() for k, o in enumerate(log)}
    last = {}
    for c in pq.read_table(f"{folder}/offset_commits.parquet").to_pylist():
        place = c["group_id"], c["topic"], c["partition"]
        last[place] = max(last.get(place, (c["commit_time"], -1)), (c["commit_time"], c["committed_offset"]))
    return copied, {(*place, sum(o < at for o in logs[place[1:]])) for place, (_, at) in last.items()}


@pytest.mark.parametrize("case", ["sf0001", "odd"])
def test_mirror_and_positions(spark, request, case, tmp_path):
    folder, out = request.getfixturevalue(case), str(tmp_path / "mirror")
    copied, positions = expected(folder)
    for _ in range(2):  # the second run finds nothing new
        found = [tuple(norm(x) for x in r) for r in mirroring.mirror_topics(spark, folder, out).collect()]
        assert len(found) == len(copied) and set(found) == copied
        assert {tuple(r) for r in spark.read.parquet(f"{out}/commits").select("group_id", "topic", "partition", "committed_offset").collect()} == positions


def test_mirror_goes_on_after_its_end(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    middle = messages.approxQuantile("offset", [0.5], 0.01)[0]
    out = str(tmp_path / "mirror")
    mirroring.copy_new_messages(messages.where(F.col("offset") < middle), out)
    # What a run that broke off leaves is replaced.
    messages.limit(5).write.parquet(f"{out}/topics/copy=1")
    (tmp_path / "mirror" / "topics" / "copy=1" / "_SUCCESS").unlink()
    mirroring.copy_new_messages(messages, out)
    found = mirroring.copied_messages(spark, out)
    assert {tuple(norm(x) for x in r) for r in found.collect()} == expected(sf0001)[0]
