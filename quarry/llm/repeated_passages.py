"""Removes long passages that repeat anywhere in a corpus, by a distributed merge of sorted suffixes.

A string of 400 bytes is found again through the suffix that starts at its anchor,
the 64-byte stretch in it with the smallest hash; equal strings have equal anchors.
Anchors that occur once are dropped.  The suffixes at the others are sorted where
the documents are, front-coded into runs, exchanged, and merged by a loser tree that
skips prefixes known to be equal.  The common prefixes it finds bound which strings
around an anchor can repeat; those are compared with the strings of the neighbours.

Strings of words, and strings at anchors too frequent for one merge, are counted by
their hashes instead: each part of the corpus sends every distinct hash once.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_features import as_bytes
from quarry.session import scratch, ship_package
from quarry.sources.tables import read_table

SIZE, ANCHOR = 400, 64
#: The shortest repeated passage that is reported for documents, in words.
PASSAGE_WORDS = 51
#: Words in the stretch that stands for a string of words.
ANCHOR_WORDS = 8
#: Suffixes that one merge task holds, on average and of any one anchor.
TASK_SUFFIXES = 60_000
#: Bytes of text whose strings are hashed at once where strings are counted.
PART_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.isin(np.arange(256), [*b" \t\n\r\v\f"])
TEXT_KEY = ["k1", "k2"]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def span_hashes(codes: np.ndarray, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of every span of bytes or word codes that depends on its content only."""
    n = len(codes)
    if len(_powers[0]) <= n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.append(np.uint64(1), np.full(2 * n, base, np.uint64)))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((CODES[codes] if codes.dtype == np.uint8 else codes) * _powers[0][:n], out=sums[1:])
    h = (sums[end] - sums[begin]) * _powers[1][begin]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes or words."""
    return span_hashes(codes, slice(0, len(codes) - size + 1), slice(size, len(codes) + 1))


def units(raw: bytes, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a text, or a code for each of its words, and where each one begins and ends."""
    codes = np.frombuffer(raw, np.uint8)
    if not words:
        at = np.arange(len(raw) + 1)
        return codes, at[:-1], at[1:]
    edges = np.flatnonzero(np.diff(~SPACE[codes], prepend=False, append=False))
    return span_hashes(codes, edges[::2], edges[1::2]), edges[::2], edges[1::2]


def anchors(codes: np.ndarray, size: int = SIZE, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions and hashes, and the first and last start of the strings that each one stands for."""
    count, spread = len(codes) - size + 1, size - anchor + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 4
    h = window_hashes(codes, anchor)
    ranked = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    padded = np.full(-(-len(h) // spread) * spread, np.iinfo(np.uint64).max)
    padded[:len(h)] = ranked
    blocks = padded.reshape(-1, spread)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[spread - 1:spread - 1 + count]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(least, prepend=np.uint64(0xFFFFFFFF)))
    at = least[first].astype(np.int64)
    return at, h[at].view(np.int64), first, np.append(first[1:], count) - 1


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are equal."""
    n, step = min(len(a), len(b)), 64
    while known < n and step:
        if a[known:known + step] == b[known:known + step]:
            known += step
        else:
            step //= 2
    return min(known, n)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, tuple]]:
    """Merge sorted runs of ``(shared, suffix, ...)``, where ``shared`` is the prefix shared with the suffix before.

    A loser tree: each loser remembers how much it shares with the last winner, so
    bytes are compared only where two contenders share equally much, and only beyond.
    Yields each row with the prefix it shares with the row before it."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    streams = [iter(r) for r in runs] + [iter(()) for _ in range(size - len(runs))]
    rows = [next(s, None) for s in streams]
    shared = [0 if r else -1 for r in rows]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = rows[a][1], rows[b][1]
        n = common_prefix(x, y, shared[a])
        won = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        shared[won[1]] = n
        return won

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1) if size > 1 else 0
    while rows[best] is not None:
        yield shared[best], rows[best]
        rows[best] = following = next(streams[best], None)
        shared[best] = following[0] if following else -1
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def front_coded(rows: list[tuple]) -> bytes:
    """Sorted rows ``(suffix, ...)`` with each suffix cut to what the one before does not share."""
    rows.sort()
    out, before = [], b""
    for suffix, *rest in rows:
        n = common_prefix(before, suffix, 0)
        out.append((n, suffix[n:], *rest))
        before = suffix
    return pickle.dumps(out, protocol=5)


def decoded(run: bytes) -> Iterator[tuple]:
    before = b""
    for n, tail, *rest in pickle.loads(run):
        before = before[:n] + tail
        yield (n, before, *rest)


def repeated_strings(rows: list[tuple[int, tuple]]) -> Iterator[tuple[int, int, int, int]]:
    """Text key, start and end of what repeated strings cover, for merged suffixes that share one anchor.

    A string that reaches ``d`` bytes back from the anchor needs ``SIZE - d`` common bytes after it."""
    hashes, owners, starts = [], [], []
    for i, (shared, (_, suffix, before, at, *_)) in enumerate(rows):
        after = max(shared if i else 0, rows[i + 1][0] if i + 1 < len(rows) else 0)
        strings = len(before) + len(suffix) - SIZE + 1
        last = min(strings, len(before) - (SIZE - after) + 1)
        if last > 0:
            hashes.append(window_hashes(np.frombuffer(before + suffix, np.uint8)[:last + SIZE - 1], SIZE))
            owners.append(np.full(last, i))
            starts.append(np.arange(at, at + last))
    if len(hashes) > 1:
        _, where, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        good = np.flatnonzero(counts[where] > 1)
        owner, start = np.concatenate(owners)[good], np.concatenate(starts)[good]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(first, np.append(first[1:], len(owner)) - 1):
            yield (*rows[owner[a]][1][4:6], int(start[a]), int(start[b]) + SIZE)


def counted_spans(pieces: DataFrame, words: int) -> DataFrame:
    """``(k1, k2, start, end)`` of what repeated strings cover, for ``pieces(part, k1, k2, at, copied, piece)`` of texts.

    A part holds pieces of bounded size, written by one task.  Where they lie, each distinct string
    hash is sent once a batch, so a string has few entries a part, however many texts share it."""
    size = words or SIZE
    parts = max(1, -(-(pieces.select(F.sum(F.octet_length("piece"))).first()[0] or 0) // PART_BYTES))

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("part"):
                yield strings_of(rows)

    def strings_of(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [window_hashes(units(p, words)[0], size) for p in rows.piece]
        found, times = np.unique(np.concatenate([*hashes, *(h for h, c in zip(hashes, rows.copied) if c)]), return_counts=True)
        shares = (found % np.uint64(parts)).astype(np.int64)
        order = np.argsort(shares, kind="stable")
        names, first = np.unique(shares[order], return_index=True)
        held = [(found[i].tobytes(), (times[i] > 1).tobytes()) for i in np.split(order, first[1:])]
        return pd.DataFrame({"share": names, "part": rows.part.iloc[0], "strings": [h for h, _ in held], "twice": [t for _, t in held]})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        strings = [np.frombuffer(s, np.uint64) for s in rows.strings]
        _, where, times = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
        good = (times[where] > 1) | np.frombuffer(b"".join(rows.twice), bool)
        kept = np.split(good, np.cumsum([len(s) for s in strings])[:-1])
        return pd.DataFrame({"part": rows.part, "strings": [s[k].tobytes() for s, k in zip(strings, kept)]})

    def covered(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        strings, out = np.sort(np.frombuffer(b"".join(known.strings), np.uint64)), []
        for k1, k2, at, piece in zip(rows.k1, rows.k2, rows["at"], rows.piece):
            codes, begin, end = units(piece, words)
            hashes = window_hashes(codes, size)
            good = strings[np.searchsorted(strings[:-1], hashes)] == hashes if len(strings) else np.zeros(len(hashes), bool)
            edges = np.flatnonzero(np.diff(good, prepend=False, append=False))
            out += [(k1, k2, at + int(begin[a]), at + int(end[b + size - 2])) for a, b in zip(edges[::2], edges[1::2])]
        return pd.DataFrame(out, columns=[*TEXT_KEY, "start", "end"])

    known = pieces.select("part", "copied", "piece").mapInPandas(distinct, "share long, part long, strings binary, twice binary") \
        .groupBy("share").applyInPandas(repeated, "part long, strings binary")
    return pieces.drop("copied").groupBy("part").cogroup(known.groupBy("part")).applyInPandas(covered, "k1 long, k2 int, start long, end long")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes that stand for the text."""
    return docs.withColumns({"k1": F.xxhash64("text"), "k2": F.hash("text")})


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(k1, k2, text)``; a query that needs this more than once moves the texts only once."""
    return keyed(docs.select("text")).groupBy(TEXT_KEY).agg(F.first("text").alias("text"))


def repeated_spans(docs: DataFrame, words: int = 0) -> DataFrame:
    """``(k1, k2, spans)``: for each text with repeated strings, by two hashes of the text, the byte ranges they cover.

    A string has 400 bytes, or ``words`` words if given; white space between words does not count."""
    spark = docs.sparkSession
    ship_package(spark)
    size, anchor, most = words or SIZE, ANCHOR_WORDS if words else ANCHOR, 0 if words else TASK_SUFFIXES
    texts = keyed(docs.select("text").where(F.octet_length("text") >= (2 * words - 1 if words else SIZE)))

    @F.pandas_udf("array<long>")
    def anchor_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([anchors(units(as_bytes(t), words)[0], size, anchor)[1] for t in batch], dtype=object)

    path = scratch(spark, "anchors")
    texts.select(*TEXT_KEY, F.explode(anchor_hashes("text")).alias("anchor")).write.parquet(path)
    found = spark.read.parquet(path)
    repeated = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)
    wanted = found.join(repeated, "anchor").groupBy(TEXT_KEY).agg(F.collect_set(F.struct("anchor", "times")).alias("wanted"))
    total, highest = repeated.select(F.sum("times"), F.max("times")).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(total or 0) // TASK_SUFFIXES))
    copies = texts.groupBy(TEXT_KEY).agg((F.count(F.lit(1)) > 1).alias("copied"))
    distinct = distinct_texts(docs).join(wanted.join(copies, TEXT_KEY), TEXT_KEY)

    def sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs: dict[int, list[tuple]] = {}
            for k1, k2, text, copied, anchors_wanted in zip(batch.k1, batch.k2, batch.text, batch.copied, batch.wanted):
                raw, names = as_bytes(text), {w["anchor"] for w in anchors_wanted if w["times"] <= most}
                for at, name, a, b in zip(*(x.tolist() for x in anchors(np.frombuffer(raw, np.uint8)))):
                    if name in names:
                        runs.setdefault(name % tasks, []).extend([(raw[at:b + SIZE], raw[a:at], a, k1, k2)] * (1 + copied))
            yield pd.DataFrame({"task": [*runs], "run": [front_coded(r) for r in runs.values()]})

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        out, group = [], []
        for shared, row in merge_runs([decoded(r) for r in rows.run]):
            if group and shared < ANCHOR:
                out += repeated_strings(group) if len(group) > 1 else []
                group = []
            group.append((shared, row))
        out += repeated_strings(group) if len(group) > 1 else []
        return pd.DataFrame(out, columns=[*TEXT_KEY, "start", "end"])

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The stretches whose strings all have an anchor that is too frequent to merge."""
        part, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for k1, k2, text, copied, anchors_wanted in zip(batch.k1, batch.k2, batch.text, batch.copied, batch.wanted):
                raw, names = as_bytes(text), [w["anchor"] for w in anchors_wanted if w["times"] > most]
                if not names:
                    continue
                codes, begin, end = units(raw, words)
                _, name, a, b = anchors(codes, size, anchor)
                edges = np.flatnonzero(np.diff(np.isin(name, names), prepend=False, append=False))
                for i, j in zip(edges[::2], edges[1::2]):
                    at = int(begin[a[i]])
                    piece = raw[at:end[b[j - 1] + size - 1]]
                    if held and held + len(piece) > PART_BYTES:
                        part, held = part + 1, 0
                    held += len(piece)
                    out.append((part, k1, k2, at, copied, piece))
            yield pd.DataFrame(out, columns=["part", *TEXT_KEY, "at", "copied", "piece"])

    spans = None
    if not words:
        spans = distinct.mapInPandas(sorted_runs, "task long, run binary") \
            .groupBy("task").applyInPandas(merged, "k1 long, k2 int, start long, end long")
    if words or (highest or 0) > most:
        path = scratch(spark, "frequent")
        distinct.mapInPandas(frequent, "part long, k1 long, k2 int, at long, copied boolean, piece binary").write.parquet(path)
        counted = counted_spans(spark.read.parquet(path), words)
        spans = spans.union(counted) if spans else counted
    return spans.groupBy(*TEXT_KEY, "start").agg(F.max("end").alias("end")) \
        .groupBy(TEXT_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def cut(raw: bytes, spans) -> tuple[bytes, int, int]:
    """What is left without the spans (sorted by start), how many bytes went, and in how many runs."""
    kept, at, removed, runs = [], 0, 0, 0
    reach = -1
    for start, end in ((s["start"], s["end"]) for s in (() if spans is None else spans)):
        if start > reach:
            kept.append(raw[at:start])
            runs += 1
        removed += max(0, end - max(start, reach))
        at = reach = max(reach, end)
    return b"".join([*kept, raw[at:]]), removed, runs


def _texts_with_spans(docs: DataFrame, words: int = 0) -> DataFrame:
    """Distinct texts with the ``spans`` of repeated bytes and the ``passages`` of so many repeated words, null where none are."""
    found = repeated_spans(docs).withColumn("passages", F.lit(None).cast("array<struct<start:long,end:long>>"))
    if words:
        passages = repeated_spans(docs, words).withColumnRenamed("spans", "passages")
        found = found.unionByName(passages, allowMissingColumns=True).groupBy(TEXT_KEY) \
            .agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("spans", "passages")))
    return distinct_texts(docs).join(found, TEXT_KEY, "left")


def without_repeats(docs: DataFrame, words: int = 0) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; a character cut in two goes whole.

    A passage has 400 bytes or more or, if ``words`` is given, at least so many words.
    All occurrences go, the first one too; a null text stays null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def left_over(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([t if t is None or not len(s) else cut(as_bytes(t), s)[0].decode("utf-8", "ignore")
                             for t, s in zip(texts, spans)], dtype=object)

    # The columns of ``docs`` travel in a struct, so none can clash with those used here.
    others = F.struct(F.lit(0), *(c for c in docs.columns if c != "text")).alias("doc")
    spans = F.array_sort(F.flatten(F.array_compact(F.array("spans", "passages"))))
    left = _texts_with_spans(docs, words).select(*TEXT_KEY, left_over("text", spans).alias("left"))
    return keyed(docs.select("text", others)).drop("text").join(left, TEXT_KEY) \
        .select(*(F.col("doc")[c].alias(c) if c != "text" else F.col("left").alias("text") for c in docs.columns))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it repeats in strings of 400 bytes, and a digest of the rest.

    ``n_passage_bytes`` and ``n_passages`` tell how much stands in repeated passages of over 50
    words, which may be shorter than 400 bytes; the digest keeps those.  A null text counts as empty."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_passage_bytes long, n_passages long")
    def measured(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for text, found, passages in zip(*columns):
                raw = as_bytes(text)
                kept, removed, runs = cut(raw, found)
                rows.append((len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), *cut(raw, passages)[1:]))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "n_passage_bytes", "n_passages"])

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = _texts_with_spans(docs, PASSAGE_WORDS).select(*TEXT_KEY, measured("text", "spans", "passages").alias("m"))
    return keyed(docs).select("doc_id", *TEXT_KEY).join(found, TEXT_KEY).select("doc_id", "m.*")
