"""Corpus operators against brute force on small rows made up for the tests.

All texts, keys and tokens here are invented.
"""

import base64
import hashlib
import json
import math
import os
import random
import re
import struct
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    chat_format, decontamination, digests, language_id, quality_model, repeated_bytes, secret_scan,
    shingle_join, source_mixing, token_files,
)

DOCS = "doc_id long, text string, source string, lang string"
SYLLABLES = {"en": "the and ing er on th st re".split(), "de": "sch ung ein lich zu ach ver ge".split()}


def prose(seed, n, lang="en"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def odd_rows():
    """Nulls in any column, empty and long texts, ties and repeated rows."""
    long = prose(5, 6000)
    return [
        (1, None, "a", "en"), (2, "", None, None), (3, " \n\t", "a", "en"), (4, "x", "b", "en"), (5, "Ünï çódé 😀", "b", "de"),
        (6, long, "a", "en"), (7, long, "a", "en"), (8, "w" * 3000, "c", "en"), (9, prose(6, 80, "de"), None, "de"),
        (9, prose(6, 80, "de"), None, "de"), (None, prose(7, 50), "a", None), (10, "a <|end|> </s> b", "b", "en"),
    ]


def test_offsets_round_trip_and_select():
    rng = np.random.default_rng(3)
    for n, top in ((1, 0), (1, 9), (200, 3), (500, 900)):
        offsets = np.cumsum(rng.integers(0, top + 1, n))
        width, low, high, marks = token_files.pack_offsets(offsets, int(offsets[-1]))
        assert (token_files.unpack_offsets(n, width, low, high) == offsets).all()
        assert [token_files.select_offset(i, width, low, high, marks) for i in range(n)] == offsets.tolist()


def test_token_files_hold_the_tokenizers_ids(spark, frame, tmp_path):
    from tokenizers import Tokenizer

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer = Tokenizer.from_str(definition)
    rows = odd_rows() + [(20, "don't 'S \x1c x\x85y <|endoftext|>Z ΑΣ İ ﬁ", "a", "en")]
    token_files.write_token_files(frame(rows, DOCS), str(tmp_path / "t"), definition, 2, block_ids=50)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 10, 20]
    texts, at = {(r[0]): r[1] for r in rows}, 0
    for r in found:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (at, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        at += len(ids)
    empty = str(tmp_path / "e")
    token_files.write_token_files(frame([], DOCS), empty, definition, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_words_that_were_forgotten_are_encoded_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 20)
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer, encode = Tokenizer.from_str(definition), token_files._encoder(definition)
    texts = [prose(i % 7, 30) + "  and, more" for i in range(20)]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode([text, None]) == [struct.pack(f"<{len(ids)}I", *ids), b""]


def filled(sizes, weights, share, most):
    """Targets by taking the excess of full sources away again and again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    budget, full = min(share, most) * sum(sizes.values()), set()
    while True:
        rest = budget - sum(most * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        target = {n: most * sizes[n] if n in full else rest * weight[n] / open_weight for n in names}
        more = {n for n in names if target[n] > most * sizes[n] + 1e-9}
        if not more:
            return target
        full |= more


def test_mix_meets_targets(spark, frame):
    rng = random.Random(1)
    rows = [(i, s, rng.randint(1, 60)) for i, s in enumerate(rng.choices(["a", "b", "c", "d", None], [9, 2, 1, 1, 3], k=4000))]
    docs = frame(rows, "doc_id long, source string, size long")
    found = source_mixing.with_copies(docs, source_mixing.mixing_plan(docs)).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 2
    for name, target in filled(sizes, (5, 2, 1), 1.5, 2).items():
        assert all(math.isclose(r["target"], target) for r in found if r["source"] == name)
        assert abs(taken[name] - target) <= 130
    again = source_mixing.with_copies(docs, source_mixing.mixing_plan(docs)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_mix_of_odd_and_no_rows(frame):
    mixed = source_mixing.mixed(frame(odd_rows(), DOCS))
    assert mixed.columns == ["doc_id", "text", "source", "lang"] and mixed.count() > 0
    assert source_mixing.mixed(frame([], DOCS)).count() == 0


def plain_repeats(texts, length=repeated_bytes.LENGTH):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                covered[i:i + length] = True
        yield covered


@pytest.mark.parametrize("together", [250, 1])
def test_repeats_match_brute_force(frame, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    passage = prose(1, 90)
    rows = odd_rows() + [(100 + i, prose(50 + i, 30) + passage[i:] + prose(90 + i, 40), "a", "en") for i in range(6)]
    rows += [(200, passage + prose(3, 9) + passage, "a", "en")]
    found = {r["doc_id"]: r for r in repeated_bytes.without_repeats(frame(rows, DOCS)).collect()}
    texts = [(t or "").encode() for _, t, *_ in rows]
    for (doc_id, *_), text, covered in zip(rows, texts, plain_repeats(texts)):
        runs = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        r = found[doc_id]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(text), covered.sum(), runs, kept)
    assert repeated_bytes.without_repeats(frame([], DOCS)).count() == 0


def test_texts_without_repeats_leave_no_contexts_on_disk(spark, frame, tmp_path):
    before = spark.conf.get("tidemark.output.dir")
    spark.conf.set("tidemark.output.dir", str(tmp_path))
    try:
        rows = [(i, prose(700 + i, 300), "a", "en") for i in range(4)]
        assert [r["n_removed"] for r in repeated_bytes.without_repeats(frame(rows, DOCS)).collect()] == [0] * 4
        assert sum(spark.read.parquet(str(p)).count() for p in tmp_path.glob("tidemark/*/*")) == 0
    finally:
        spark.conf.set("tidemark.output.dir", before)


def test_a_line_that_fills_documents_is_compared_once_for_each(spark, frame, tmp_path):
    before = spark.conf.get("tidemark.output.dir")
    spark.conf.set("tidemark.output.dir", str(tmp_path))
    try:
        texts = [prose(800 + i, 20) + " one line.\n" * 400 + prose(900 + i, 90 * i) for i in range(4)]
        found = {r["doc_id"]: r for r in repeated_bytes.without_repeats(frame([(i, t, "a", "en") for i, t in enumerate(texts)], DOCS)).collect()}
        for i, covered in enumerate(plain_repeats([t.encode() for t in texts])):
            assert bytes(found[i]["kept"]) == np.frombuffer(texts[i].encode(), np.uint8)[~covered].tobytes()
        contexts = spark.read.parquet(*map(str, tmp_path.glob("tidemark/repeated_contexts/*")))
        assert contexts.groupBy("core", "context").count().agg({"count": "max"}).first()[0] == len(texts)
    finally:
        spark.conf.set("tidemark.output.dir", before)


def test_signing_many_texts_takes_bounded_memory():
    texts = [prose(i, 2_000) for i in range(40)] * 10
    size = sum(map(len, texts))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text_key": list(map(str, range(len(texts)))), "text": texts})
    tracemalloc.start()
    try:
        signed = sum(b.num_rows for b in shingle_join._signed(2)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert signed == len(texts) and most < 40_000_000 < 10 * size


def test_secrets_are_confirmed_by_structure():
    der = b"\x30\x2d\x02\x01\x00\x04\x28" + bytes(range(40))
    ssh = b"".join(struct.pack(">I", len(x)) + x for x in (b"ssh-ed25519", bytes(32)))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2lnbmF0dXJl"
    kinds = lambda text: [secret_scan.KINDS[k] for _, k, _ in secret_scan.findings(text)]
    assert kinds(f"x {base64.b64encode(ssh).decode()} y") == ["ssh"]
    assert kinds(f"é {der.hex().upper()}") == kinds(f"x {base64.b64encode(der).decode()}") == ["der"]
    assert kinds(f"é {der[:-1].hex().upper()}") == []
    assert kinds(f"a {signed} b") == ["signed"]
    assert kinds(f"a {part({'typ': 'x'})}.{part({'sub': 1})}.c2ln b") == []
    assert secret_scan.findings("Password: 'hunter-2-made-up' AKIAMADEUPMADEUP") == [(0, 0, 27), (29, 1, 45)]
    assert kinds("token=short AKIASHORT " + "ab" * 15) == [] and kinds("ab" * 16) == ["hex"]
    assert secret_scan.findings(None) == secret_scan.findings("") == []


def test_chats_read_back_exactly(spark, frame):
    nasty = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|> <", "[\\/INST]\\", None, "", "a\nb<"]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(zip(["user", "assistant", None, "assistant"] * 2, nasty))]
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.formatted_chats(chat_format.row_records(
        frame(rows, "conv_id long, turn long, role string, text string")))).collect()}
    whole = "".join(f"{r or ''}\n{x or ''}\n" for c, _, r, x in rows if c == 1)
    loss = "".join(x or "" for c, _, r, x in rows if c == 1 and r == "assistant")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for c in (1, 2):
        assert (got[c]["n_turns"], got[c]["turns_sha256"], got[c]["loss_chars"], got[c]["loss_sha256"]) == (
            7, digest(whole), len(loss), digest(loss))


def test_layouts_give_the_same_turns(spark):
    from pyspark.sql import functions as F

    records = [
        {"prompt": "p", "response": "r"}, {"instruction": "p", "output": "r"},
        {"messages": [{"role": "user", "content": "p"}, {"role": "assistant", "content": "r"}]},
        {"conversations": [{"from": "human", "value": "p"}, {"from": "gpt", "value": "r"}]}, {"other": {"x": 1}},
    ]
    rows = spark.createDataFrame([(i, 0, json.dumps(x)) for i, x in enumerate(records)], "conv_id long, turn long, json string")
    got = chat_format.canonical_turns(rows.select("conv_id", "turn", F.parse_json("json").alias("record"))).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r["turns"] or []] for r in got] == [[("user", "p"), ("assistant", "r")]] * 4 + [[]]
    assert [r["layout"] is None for r in got] == [True] * 4 + [False]


def test_leaks_are_found_despite_replaced_words(frame):
    items = [(k, prose(k, 40)) for k in range(5)] + [(9, None), (10, "too short")]
    words = items[2][1].split()
    words[10], words[25] = "replaced", "too"
    docs = odd_rows() + [(50, prose(60, 30) + " " + items[1][1] + " " + prose(61, 9), "a", "en"), (51, " ".join(words), "a", "en"),
                         (52, prose(62, 300), "a", "en")]
    benchmark = frame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(frame(docs, DOCS), benchmark).collect()}
    assert found == {(50, 1), (51, 2)}
    assert decontamination.contaminated(frame([], DOCS), benchmark).count() == 0


def test_quality_model_prefers_trusted_text(frame):
    rows = [(i, prose(i, 60), "a", "en") for i in range(80)] + [(900, "zq#x " * 60, "a", "en")] + [
        (None, None, None, None), (901, "", "a", "en"), (902, "wörter", "a", "xx")]
    docs = frame(rows, DOCS)
    found = {r["doc_id"]: r for r in quality_model.judged(docs, frame([(i,) for i in range(60)], "doc_id long")).collect()}
    assert not found[900]["keep"] and sum(found[i]["keep"] for i in range(80)) >= 78
    assert not found[901]["keep"] and found[902]["keep"] and found[902]["perplexity"] is None
    assert quality_model.judged(frame([], DOCS), frame([], "doc_id long")).count() == 0


def plain_perplexity(text, rows):
    """Cost of each symbol by looking up one order after another."""
    share = {(r["size"], r["gram"]): r["p"] for r in rows if r["p"] is not None}
    rest = {(r["size"], r["gram"]): r["rest"] for r in rows if r["p"] is None}
    data = np.frombuffer(text.encode(), np.uint8)
    bits = 0
    for gram in quality_model._grams(data, np.array([0, len(data)])).tolist():
        p = 1 / 32
        for size in range(1, quality_model.ORDER + 1):
            part = gram & ((1 << 5 * size) - 1)
            p = share.get((size, part), 0) + rest.get((size, part >> 5), 1) * p
        bits -= math.log2(p)
    return 2 ** (bits / len(data))


def test_perplexities_match_plain_lookups(frame, monkeypatch):
    monkeypatch.setattr(quality_model, "TOGETHER", 3)
    model = quality_model.fit(frame([(prose(i, 50, lang), lang) for i in range(30) for lang in SYLLABLES], "text string, lang string")).cache()
    rows = [r for r in odd_rows() if r[3] in SYLLABLES] + [(50 + i, prose(i + 20, 30, "de"), "a", "en") for i in range(9)]
    found = sorted((r["doc_id"], r["perplexity"] or 0) for r in quality_model.perplexities(frame(rows, DOCS), model).collect())
    known = {lang: [r for r in model.collect() if r["lang"] == lang] for lang in SYLLABLES}
    expected = sorted((i, plain_perplexity(t, known[lang]) if t else 0) for i, t, _, lang in rows)
    assert [i for i, _ in found] == [i for i, _ in expected]
    assert np.allclose([p for _, p in found], [p for _, p in expected], rtol=1e-4)


def test_languages_are_told_apart(spark, frame):
    train = [(prose(i, 60, lang), lang) for i in range(40) for lang in SYLLABLES] + [(None, "en"), ("x", None)]
    model = language_id.learn_languages(frame(train, "text string, lang string"))
    texts = [prose(500 + i, 12, lang) for i in range(50) for lang in SYLLABLES]
    lang, score, _ = model.predict(texts + [None, "", "12 34!"])
    assert lang == ["en", "de"] * 50 + ["und"] * 3 and (score[:100] > 0.5).all() and (score[100:] == 0).all()
    nothing = language_id.learn_languages(frame([], "text string, lang string"))
    assert nothing.predict(["text"])[0] == ["und"]


def test_a_filter_on_languages_judges_no_text_twice(spark, frame):
    model = language_id.learn_languages(frame([(prose(i, 60, lang), lang) for i in range(20) for lang in SYLLABLES], "text string, lang string"))
    docs = frame([(prose(500 + i, 12, lang),) for i in range(5) for lang in SYLLABLES] + [(None,)], "text string")
    known = docs.withColumn("found", language_id.language(F.col("text"), model, spark)).filter("found.lang != 'und'")
    assert sorted(r["found"]["lang"] for r in known.collect()) == ["de"] * 5 + ["en"] * 5
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_code_lengths_are_shares():
    tree = language_id.train([prose(1, 200)])
    context = int.from_bytes(b"the", "big") << 8
    shares = np.exp2(-language_id.code_bits(tree, (context + np.arange(256)).astype(np.uint32)))
    assert 0.5 < shares.sum() <= 1 + 1e-9


def brute_groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        sets[doc_id] = (text, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a, (ta, sa) in sets.items():
            for b, (tb, sb) in sets.items():
                if a != b and ta is not None and (ta == tb or sa and len(sa & sb) >= 0.8 * len(sa | sb)):
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("part_rows", [250, 4])
def test_near_copies_are_grouped(frame, monkeypatch, part_rows):
    monkeypatch.setattr(shingle_join, "PART_ROWS", part_rows)
    rows = [r for r in odd_rows() if r[0] is not None][:9]
    for g in range(4):
        base = prose(g, 200).split()
        for k in range(8):
            mine = list(base)
            mine[20 * k + 7] = f"edit{g}{k}"
            rows.append((100 + 10 * g + k, " ".join(mine), "a", "en"))
    rows += [(300 + i, prose(300 + i, 40), "b", "en") for i in range(20)]
    found = {r["doc_id"]: r for r in shingle_join.near_duplicates(frame(rows, DOCS)).collect()}
    assert {i: r["group_id"] for i, r in found.items()} == brute_groups(rows)
    assert all(found[100 + 10 * g + k]["links"] == 7 for g in range(4) for k in range(8))
    assert shingle_join.near_duplicates(frame([], DOCS)).count() == 0


def test_connected_groups_of_a_chain(frame):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = {r["id"]: r["root"] for r in shingle_join.connected(frame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_fingerprints_follow_likeness(frame):
    import pyarrow as pa

    base, other = prose(1, 400), prose(2, 400)
    edited = base[:len(base) * 3 // 4] + other[:len(base) // 4]
    a, b, c, d, e, f = digests.fingerprints(pa.array([base, edited, other, base, None, ""]))
    assert a == d and e == f and digests.likeness_of(a, d) == digests.likeness_of(e, f) == 1
    assert digests.likeness_of(a, b) > 0.6 > 0.2 > digests.likeness_of(a, c) and digests.likeness_of(a, e) == 0
    rows = frame(odd_rows(), DOCS).select("doc_id", digests.fingerprint("text").alias("f")).collect()
    assert len(rows) == len(odd_rows()) and all(r["f"] for r in rows)


def test_window_entropies_are_exact():
    data = np.frombuffer(prose(1, 100).encode(), np.uint8)
    found = digests.window_entropies(data, 16) / 4096
    for i in range(0, len(found), 7):
        share = np.array(list(Counter(data[i:i + 16].tolist()).values())) / 16
        assert abs(found[i] + (share * np.log2(share)).sum()) < 0.01


def test_pipeline_stages_pass_odd_and_empty_tables(spark, frame, tmp_path):
    import corpus_pipeline

    frame([(1, prose(900, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for k, rows in enumerate((odd_rows(), [])):
        docs = frame(rows, DOCS)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, str(tmp_path))
            path = str(tmp_path / f"{k}{name}")
            result.write.parquet(path)
            docs = spark.read.parquet(path)
            assert name == "token files" or docs.columns == ["doc_id", "text", "source", "lang"]
        assert docs.count() > 0 if rows else docs.count() == 0


def test_new_clean_texts_pass_where_few_are_trusted(frame):
    def text(seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(150))

    found = quality_model.judged(frame([(i, text(i), "a", "en") for i in range(60)], DOCS), frame([(i,) for i in range(20)], "doc_id long"))
    assert sum(r["keep"] for r in found.collect() if r["doc_id"] >= 20) >= 36


def test_masks_find_any_two_replaced_words():
    size = decontamination.OVERLAP
    for a in range(size):
        for b in range(size):
            assert any(all(x == "0" or at + i not in (a, b) for i, x in enumerate(mask))
                       for mask in decontamination.MASKS for at in range(size - len(mask) + 1))


def test_keys_are_found_in_any_line_layout():
    # Made up for the test: counting bytes in the shape of a key.
    der = b"\x30\x82\x01\x31\x02\x01\x00\x04\x82\x01\x2a" + bytes(k % 251 for k in range(298))
    whole = base64.b64encode(der).decode()
    lines = [whole[i:i + 64] for i in range(0, len(whole), 64)]
    for end in ("\n", "\r\n", "\\n", "\\r\\n", "\n    ", "\n\t"):
        text = f"-----BEGIN PRIVATE KEY-----{end}{end.join(lines)}{end}-----END PRIVATE KEY-----"
        (start, kind, stop), = [x for x in secret_scan.findings(text) if x[1] >= 3]
        assert (secret_scan.KINDS[kind], text[start:stop]) == ("der", end.join(lines))
    late = b"\x30\x3d\x02\x01\x00\x04\x38" + bytes(40) + b"\xff" * 16
    safe = base64.urlsafe_b64encode(late).decode()
    assert min(safe.find(x) for x in "-_" if x in safe) > 43
    assert secret_scan.findings(f"x {safe} y") == [(2, 3, 2 + len(safe))]


def test_copies_do_not_crowd_out_other_training_texts(frame, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 20)
    rows = [(prose(1, 30), "en")] * 3000 + [(prose(i, 30), "en") for i in range(2, 40)]
    sample = [r["text"] for r in language_id._sample(frame(rows, "text string, lang string")).collect()]
    assert len(sample) == len(set(sample)) == 20


def test_short_and_unspaced_passages_are_found(frame):
    items = [(1, "Who painted this?"), (2, "水の中で一番速く泳ぐ魚は何ですか"), (3, "One two three four five six seven eight nine")]
    docs = [(1, "who painted this", "a", "en"), (2, "They asked who painted this, and when.", "a", "en"), (3, "Who painted that?", "a", "en"),
            (4, "昨日の問題は、水の中で一番速く泳ぐ魚は何ですか、でした。", "a", "ja"), (5, "水の中で泳ぐ", "a", "ja"),
            (6, "zero one two three four five six seven eight nine", "a", "en")]
    found = decontamination.contaminated(frame(docs, DOCS), frame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (4, 2), (6, 3)]


def test_numerals_are_no_letters(frame):
    model = language_id.learn_languages(frame([(prose(i, 60), "en") for i in range(9)], "text string, lang string"))
    assert model.predict(["12 \u00bd", "\u2460 \u00b2", "\u2460 the"])[0] == ["und", "und", "en"]


def test_mix_keeps_columns_of_any_name(frame):
    rows = [(i, prose(i, 9), "ab"[i % 2], 7, "t", i) for i in range(40)]
    found = source_mixing.mixed(frame(rows, "doc_id long, text string, source string, copies int, target string, source_size long"))
    assert found.columns == ["doc_id", "text", "source", "copies", "target", "source_size"]
    assert {tuple(r) for r in found.collect()} <= set(rows) and found.count() > 40


def test_three_part_tokens_are_found_in_one_reading():
    slow = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["eyJ", "a", ".", ".", " ", "-"], k=rng.randint(1, 16)))
        assert secret_scan._three_parts(text) == [m.span() for m in slow.finditer(text)]
    start = time.process_time()
    secret_scan.findings("eyJ" * 200_000)
    assert time.process_time() - start < 5


def test_one_word_answers_match_whole_texts_only(frame):
    docs = [(i, "They said yes to option B. " + prose(i, 20), "a", "en") for i in range(20)] + [(50, "yes!", "a", "en"), (51, " Option b", "a", "en")]
    found = decontamination.contaminated(frame(docs, DOCS), frame([(1, "Yes"), (2, "option B")], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(50, 1), (51, 2)]


def test_single_bad_words_and_repetition_are_rejected(frame):
    # Made up for the test: "qxzjkvq" stands for an insult.
    bad = [(100 + i, prose(100 + i, 150) + " qxzjkvq " + prose(200 + i, 150), "a", "en") for i in range(20)]
    docs = [(i, prose(i, 300), "a", "en") for i in range(60)] + bad + [(300, "the " * 300, "a", "en")]
    ids = lambda of: frame([(i,) for i in of], "doc_id long")
    found = {r["doc_id"]: r["keep"] for r in quality_model.judged(frame(docs, DOCS), ids(range(60)), distrusted_ids=ids(range(100, 110))).collect()}
    assert not any(found[i] for i in range(100, 120)) and not found[300]
    assert sum(found[i] for i in range(60)) >= 57


@pytest.mark.parametrize("finishes", [[0.5], [0.25, 0.25, 0.25], [k / 997 for k in range(900)] + [0.3 + k * 1e-13 for k in range(60)]])
def test_end_of_a_mix_matches_a_running_sum(frame, finishes):
    rng = random.Random(3)
    rows = [(f, rng.randint(1, 9)) for f in finishes]
    queue = frame(rows, "finish double, size long").cache()
    total = sum(n for _, n in rows)
    for budget in (0, total // 3, total - 1, total):
        passed = [f for f in sorted(set(finishes)) if sum(n for x, n in rows if x <= f) > budget + 0.5]
        assert source_mixing._end_of_mix(queue, budget) == (passed[0] if passed else None)


def test_keys_end_where_their_length_says():
    # Made up for the test: counting bytes in the shape of a key, and words after it.
    der = b"\x30\x82\x01\x31\x02\x01\x00\x04\x82\x01\x2a" + bytes(k % 251 for k in range(298))
    whole = base64.b64encode(der).decode()
    assert len(der) % 3 == 0 and not whole.endswith("=")
    lines = "\n".join(whole[i:i + 64] for i in range(0, len(whole), 64))
    for after in ("\nRegards", "\nRegards\nAnna", "\n" + "word" * 30, ""):
        assert [x for x in secret_scan.findings(lines + after) if x[1] >= 3] == [(0, 3, len(lines))]


def test_pairs_at_the_least_likeness_are_found(frame):
    rows = []
    for g in range(400):
        base = prose(5000 + g, 94).split()
        other = list(base)
        other[20], other[60] = f"edit{g}", f"change{g}"
        rows += [(2 * g, " ".join(base), "a", "en"), (2 * g + 1, " ".join(other), "a", "en")]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(90)} for _, t, *_ in rows[:2]]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) == 0.8
    found = shingle_join.near_duplicates(frame(rows, DOCS)).filter("links = 1").count() / 2
    assert found >= 0.985 * 400
