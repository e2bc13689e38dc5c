"""Repeated strings against looking at every start; the texts are made up for the test."""

import hashlib
import random
from collections import Counter

from quarry.llm import repeated_passages as rp


def brute(texts):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 400] for r in raws for i in range(len(r) - 399))
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - 399):
            if seen[r[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        yield bytes(c for c, g in zip(r, gone) if not g), sum(gone), sum(a < b for a, b in zip(b"\0" + gone, gone))


def texts():
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdé ü漢") for _ in range(n))
    passages = [prose(n) for n in (330, 398, 400, 401, 700, 2500)]
    out = [prose(rng.randint(0, 300)) + rng.choice(passages) + prose(rng.randint(0, 600)) + rng.choice(passages) for _ in range(40)]
    base = passages[5]
    for _ in range(15):
        at = rng.randrange(len(base))
        out.append(base[:at] + "#" + base[at + rng.randint(0, 3):])
    return [*out, None, "", "x" * 399, "x" * 400, "ab" * 900, "y" * 401, "z" * 5000, out[0], out[0], prose(9000)]


def test_every_start(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, spans int").repartition(5)
    for limit in (60_000, 6):
        rp.TASK_SUFFIXES = limit
        spans = {(r.k1, r.k2): r.spans for r in rp.repeated_spans(frame).collect()}
        keys = frame.selectExpr("doc_id", "text", "xxhash64(text) k1", "hash(text) k2").collect()
        want = [*brute(rows)]
        for r in keys:
            assert rp.cut((r.text or "").encode(), spans.get((r.k1, r.k2))) == want[r.doc_id], r.doc_id
    rp.TASK_SUFFIXES = 60_000
    left = {r.doc_id: r.text for r in rp.without_repeats(frame.drop("spans")).collect()}
    assert all(left[i] == (None if rows[i] is None else k.decode("utf-8", "ignore")) for i, (k, _, _) in enumerate(want))


def test_merge_skips_nothing():
    rng = random.Random(1)
    runs = [[bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 30))] for _ in range(7)]
    merged = [*rp.merge_runs([rp.decoded(rp.front_coded([(s, 0) for s in r])) for r in runs])]
    assert [row[1] for _, row in merged] == sorted(s for r in runs for s in r)
    for (_, a), (shared, b) in zip(merged, merged[1:]):
        assert shared == rp.common_prefix(a[1], b[1], 0)


def test_no_rows(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_shared_string_is_sent_once_a_part(spark):
    """A passage in many texts is not merged: no task gets a row for each of them."""
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, most, merge = prose(900), rp.TASK_SUFFIXES, rp.merge_runs
    rows = [prose(300) + passage + prose(300) for _ in range(60)]

    def bounded(runs):
        runs = [[*r] for r in runs]
        assert sum(map(len, runs)) <= 40
        return merge(runs)

    rp.TASK_SUFFIXES, rp.merge_runs = 20, bounded
    try:
        left = [r.text for r in rp.without_repeats(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    finally:
        rp.TASK_SUFFIXES, rp.merge_runs = most, merge
    assert sorted(left) == sorted(kept.decode() for kept, _, _ in brute(rows))


def test_document_report(spark, tmp_path):
    """Both measures of a table, against every start; a passage of 51 short words has fewer than 400 bytes."""
    rng = random.Random(4)
    prose = lambda n: " ".join(f"{rng.randrange(10 ** 4)}" for _ in range(n))
    short, long = prose(51), prose(120)
    rows = [prose(60) + f" {short}\n" + prose(5), f"{short} " + prose(70), long + " " + prose(9), prose(80) + "\t" + long, prose(200), None, ""]
    spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in rp.document_repeats(spark, str(tmp_path)).collect()}
    for i, (kept, removed, runs) in enumerate(brute(rows)):
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len((rows[i] or "").encode()), removed, runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    sizes = [len(short), len(short), len(long), len(long), 0, 0, 0]
    assert [found[i].n_passage_bytes for i in range(7)] == sizes
    assert [found[i].n_passages for i in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    assert found[0].n_removed == 0 < found[2].n_removed
