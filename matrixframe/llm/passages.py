"""Fuzzy passages that texts repeat from other texts.

Every run of ``SEED_WORDS`` words in a text is a seed, so a passage is found wherever one such
run is left unchanged. Seeds are dealt to buckets by their hash, packed to a few
bytes each, and each is matched with its first occurrence (the smallest document id), so a passage that
thousands of documents hold gives one match for each of them, not one for each pair.

The first text with a seed need not be one with the whole passage: a common line may stand in it in other surroundings. So
seeds that lead to no passage are matched once more, with the first text that has the same seed and the same least hash of the
word pairs around it, in several orders of hashes.

The matches of a text with an earlier one are chained in the order in which both
have them, at a cost for gaps, with a Fenwick tree of best prefixes. Chains, also those of
one match, are then aligned word by word on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.batches import list_column, mix, text_chunks, window_hashes
from matrixframe.llm.text import words_with_gaps
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

SEED_WORDS = 8
#: A bucket of seeds is for so many characters of text; there are this many buckets at least.
BUCKET_CHARS, LEAST_BUCKETS = 12_000_000, 64
#: Word pairs so far before and behind a seed are its surroundings; their least hash is taken in these orders.
AROUND = 20
ORDERS = (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89)
#: Seeds whose surroundings are looked at together.
SEEDS_AT_ONCE = 1 << 15
#: What a match adds to a chain's score, and what a word between two matches costs.
MATCH_GAIN, GAP_COST = 8.0, 0.5
#: A chain ends where more words than this lie between two matches.
GAP_WORDS = 30
#: Words around a chain in which its ends are sought.
MARGIN = 64
#: Words that one side may have more than the other where they go on with so many equal ones.
SHIFTS, SHIFT_EQUAL = ((0, 1), (1, 0), (0, 2), (2, 0), (1, 2), (2, 1)), 4
#: Parts of texts are fetched from and up to multiples of this, so one text has few different parts.
PART_WORDS = 64
#: An aligned chain counts if so many of its words, and this share of them, are equal.
LEAST_EQUAL, LEAST_SHARE = 15, 0.7
#: Aligned chains this close together are one passage.
JOINED_WITHIN = 4


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: bytes that hardly differ stand together, and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _dealt(runs: np.ndarray, own: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Seeds by bucket, packed: five bytes of each hash, and where the seeds stand."""
    bucket = ((runs >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, own, place = bucket[order], own[order], place[order].astype(np.int32)
    hashes = runs[order].view(np.uint8).reshape(-1, 8)[:, :5]
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + 1)).tolist(), len(bucket)]
    parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.record_batch(
        [pa.array([int(bucket[p.start]) for p in parts], pa.int32()),
         pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
         pa.array([_planes(np.diff(own[p], prepend=0)) for p in parts], pa.binary()),
         pa.array([_planes(place[p]) for p in parts], pa.binary())],
        ["bucket", "hashes", "ids", "places"],
    )


_PACKED = "bucket int, hashes binary, ids binary, places binary"


def _seeds(docs: DataFrame, buckets: int) -> DataFrame:
    """All seeds, packed for each bucket and some texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for at, texts in text_chunks(batch.column("text"), fold_case=True):
                bounds = texts.word_bounds()
                runs = window_hashes(texts.word_hashes(), SEED_WORDS)
                row = texts.row[: len(runs)]
                whole = np.flatnonzero(np.arange(len(runs)) + SEED_WORDS <= bounds[row + 1])
                yield _dealt(runs[whole], ids[at + row[whole]], whole - bounds[row[whole]], buckets)

    return docs.mapInArrow(rows, _PACKED)


def surroundings(pairs: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least hashes of the word pairs around seeds, one column for each of ``ORDERS``.

    ``pairs`` are hashes of all word pairs in a row, and seed k stands at ``at[k]`` in the text of the words from ``start[k]`` to ``end[k]``.
    """
    steps = np.array([*range(-AROUND, -1), *range(SEED_WORDS, SEED_WORDS + AROUND - 1)])
    found = np.empty((len(at), len(ORDERS)), np.uint64)
    for a in range(0, len(at), SEEDS_AT_ONCE):
        part = slice(a, a + SEEDS_AT_ONCE)
        places = at[part, None] + steps
        inside = (places >= start[part, None]) & (places + 2 <= end[part, None])
        around = pairs[np.where(inside, places, 0)]
        for c, salt in enumerate(ORDERS):
            found[part, c] = np.where(inside, around ^ np.uint64(salt), np.uint64(2**64 - 1)).min(1)
    return found


def _seeds_in_place(docs: DataFrame, buckets: int) -> DataFrame:
    """The seeds at ``places`` of each text together with their surroundings, packed like all seeds."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("id").to_numpy(zero_copy_only=False), batch.column("places")
            for at, texts in text_chunks(batch.column("text"), fold_case=True):
                words, bounds = texts.word_hashes(), texts.word_bounds()
                own = places.slice(at, len(bounds) - 1)
                row, place = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()), own.flatten().to_numpy()
                # Of repeated ids, each text has the places of all.
                real = place + SEED_WORDS <= np.diff(bounds)[row]
                row, place = row[real], place[real]
                if len(row):
                    start = bounds[row]
                    around = surroundings(window_hashes(words, 2), start + place, start, bounds[row + 1])
                    runs = window_hashes(words, SEED_WORDS)[start + place]
                    for c in range(len(ORDERS)):
                        yield _dealt(mix(runs + mix(around[:, c] + np.uint64(c))), ids[at + row], place, buckets)

    return docs.mapInArrow(rows, _PACKED)


def _repeated(packed: DataFrame) -> DataFrame:
    """Each seed that several texts have: ``(id, x, other, y)``.

    ``other`` is the first text with the seed, which has rows as well, and ``y`` the first place there.
    """

    def match(table: pa.Table) -> pa.Table:
        column = lambda c: table.column(c).to_pylist()
        short = np.frombuffer(b"".join(column("hashes")), np.uint8).reshape(-1, 5)
        hashes = np.zeros((len(short), 8), np.uint8)
        hashes[:, :5] = short
        hashes = hashes.view(np.int64).ravel()
        ids = np.concatenate([np.cumsum(_from_planes(p, np.int64)) for p in column("ids")])
        places = np.concatenate([_from_planes(p, np.int32) for p in column("places")])
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((places[order], ids[order], hashes[order]))]
        hashes, ids, places = hashes[order], ids[order], places[order]
        new = np.append(True, np.diff(hashes) != 0)[: len(order)]
        first = np.flatnonzero(new)
        seed = np.cumsum(new) - 1
        shared = (np.maximum.reduceat(ids, first) > ids[first])[seed] if len(first) else new
        origin = first[seed[shared]]
        return pa.table({"id": ids[shared], "x": places[shared], "other": ids[origin], "y": places[origin]})

    return packed.groupBy("bucket").applyInArrow(match, "id long, x int, other long, y int")


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches ``(x, y)``, as lists of their numbers; each match is in one chain at most.

    Both positions rise along a chain. A chain scores ``MATCH_GAIN`` a match, less ``GAP_COST`` for
    the words between two matches (the mean of both sides). That cost is a sum of a part for
    each end, so the best predecessor is a maximum over all smaller ``y``, which a Fenwick tree
    keeps while ``x`` rises.
    """
    order = np.lexsort((-y, x))
    xs, ys = x[order].tolist(), y[order].tolist()
    rank = {v: i + 1 for i, v in enumerate(sorted(set(ys)))}
    tree = [(0.0, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(xs), [-1] * len(xs)
    for i, (a, b) in enumerate(zip(xs, ys)):
        at, k, best = GAP_COST * (a + b) / 2, rank[b] - 1, (0.0, -1)
        while k:
            best = max(best, tree[k])
            k &= k - 1
        if best[1] >= 0 and best[0] > at:
            score[i], before[i] = MATCH_GAIN + best[0] - at, best[1]
        else:
            score[i] = MATCH_GAIN
        k = rank[b]
        while k < len(tree):
            tree[k] = max(tree[k], (score[i] + at, i))
            k += k & -k
    used, chains = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=lambda i: -score[i]):
        found: list[int] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if found and max(xs[found[-1]] - xs[i], ys[found[-1]] - ys[i]) > GAP_WORDS + SEED_WORDS:
                chains.append(order[found[::-1]])
                found = []
            found.append(i)
            i = before[i]
        if found:
            chains.append(order[found[::-1]])
    return chains


def _thinned(other: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The numbers of the matches that are needed, by other text: of matches that follow word by word, those that still touch."""
    order = np.lexsort((x, x - y, other))
    o, d, p = other[order], (x - y)[order], x[order]
    starts = np.append(True, (np.diff(o) != 0) | (np.diff(d) != 0) | (np.diff(p) != 1))
    since = p - p[np.flatnonzero(starts)][np.cumsum(starts) - 1]
    return order[(since % SEED_WORDS == 0) | np.append(starts[1:], True)]


def _chains(matches: DataFrame) -> DataFrame:
    """Chains ``(id, other, xs, ys)`` of each text's matches; a text has no more matches than words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, found in zip(batch.column("id").to_pylist(), batch.column("found")):
                parts = found.values
                other, y, x = (parts.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                kept = _thinned(other, y, x)
                other, y, x = other[kept], y[kept], x[kept]
                cuts = [0, *(np.flatnonzero(np.diff(other)) + 1).tolist(), len(other)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    own = [np.zeros(1, np.int64)] if b - a == 1 else chain(x[a:b], y[a:b])
                    out += [(i, int(other[a]), x[a:b][c], y[a:b][c]) for c in own]
            yield pa.record_batch(
                [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()),
                 list_column([r[2] for r in out], pa.int32()), list_column([r[3] for r in out], pa.int32())],
                ["id", "other", "xs", "ys"],
            )

    grouped = matches.groupBy("id").agg(F.collect_list(F.struct("other", "y", "x")).alias("found"))
    return grouped.mapInArrow(rows, "id long, other long, xs array<int>, ys array<int>")


def _parts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Short word hashes of the parts ``(id, low, high)`` of texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranges = batch.column("id").to_pylist(), batch.column("ranges")
            for at, texts in text_chunks(batch.column("text"), fold_case=True):
                hashes, bounds = texts.word_hashes().astype(np.uint32).view(np.int32), texts.word_bounds()
                found = [(ids[at + k], r["low"], r["high"], hashes[a:b][r["low"] : r["high"]])
                         for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) for r in ranges[at + k].as_py()]
                yield pa.record_batch(
                    [*(pa.array([f[c] for f in found], t) for c, t in enumerate((pa.int64(), pa.int32(), pa.int32()))),
                     list_column([f[3] for f in found], pa.int32())],
                    ["id", "low", "high", "words"],
                )

    ranges = wanted.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return docs.join(ranges, "id").select("id", "text", "ranges").mapInArrow(rows, "id long, low int, high int, words array<int>")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two short parts have in common, in order."""
    if len(a) == len(b):
        return int((a == b).sum())
    row = [0] * (len(b) + 1)
    other = b.tolist()
    for v in a.tolist():
        corner = 0
        for j, w in enumerate(other):
            corner, row[j + 1] = row[j + 1], corner + 1 if v == w else max(row[j + 1], row[j])
    return row[-1]


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far equal words go on from here, few changed, added or lost ones among them: words of both sides, equal words."""
    x = y = equal = 0
    a, b = a[:MARGIN], b[:MARGIN]
    while True:
        n = min(len(a) - x, len(b) - y)
        if n:
            same = a[x : x + n] == b[y : y + n]
            gain = np.cumsum(np.where(same, 1, -3))
            best = int(gain.argmax())
            if gain[best] > 0:
                x, y, equal = x + best + 1, y + best + 1, equal + int(same[: best + 1].sum())
        for i, j in SHIFTS:
            ahead = a[x + i : x + i + SHIFT_EQUAL]
            if len(ahead) == SHIFT_EQUAL and ahead.tobytes() == b[y + j : y + j + SHIFT_EQUAL].tobytes():
                x, y = x + i, y + j
                break
        else:
            return x, y, equal


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> tuple[int, int, int]:
    """Where the passage around a chain starts and ends in ``a``, and how many of its words are equal in ``b``."""
    left, _, equal = _reach(a[: xs[0]][::-1], b[: ys[0]][::-1])
    x, y = int(xs[0]), int(ys[0])
    for nx, ny in zip(xs.tolist(), ys.tolist()):
        if nx < x or ny < y:  # words that the match before has counted
            equal += min(nx - x, ny - y)
        elif nx > x or ny > y:
            equal += _common(a[x:nx], b[y:ny])
        equal += SEED_WORDS
        x, y = nx + SEED_WORDS, ny + SEED_WORDS
    right, _, more = _reach(a[x:], b[y:])
    return int(xs[0]) - left, x + right, max(0, equal + more)


def _aligned(chains: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys, a, b = ((c.values.to_numpy(), c.offsets.to_numpy().tolist()) for c in (batch.column(n) for n in ("xs", "ys", "a", "b")))
            low, other_low = batch.column("low").to_numpy(), batch.column("other_low").to_numpy()
            arrays = lambda c, k: c[0][c[1][k] : c[1][k + 1]]
            found = [align(arrays(a, k), arrays(b, k), arrays(xs, k) - low[k], arrays(ys, k) - other_low[k]) for k in range(len(batch))]
            start, end, equal = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("id"), batch.column("other"), pa.array(low + start), pa.array(low + end), pa.array(equal)],
                                  ["id", "other", "start", "end", "equal"])

    return chains.mapInArrow(rows, "id long, other long, start long, end long, equal long")


def _stretches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """What matches ``(id, other, y, x)`` lead to: stretches of texts ``(id, other, start, end, equal)`` with few words changed."""
    low = lambda c: (F.floor(F.greatest(F.element_at(c, 1) - MARGIN, F.lit(0)) / PART_WORDS) * PART_WORDS).cast("int")
    high = lambda c: (F.ceil((F.element_at(c, -1) + SEED_WORDS + MARGIN) / PART_WORDS) * PART_WORDS).cast("int")
    chains = stage_table(
        _chains(matches)
        .select("*", low("xs").alias("low"), high("xs").alias("high"), low("ys").alias("other_low"), high("ys").alias("other_high")),
        "chains",
    )
    wanted = chains.select("id", "low", "high").unionByName(
        chains.select(F.col("other").alias("id"), F.col("other_low").alias("low"), F.col("other_high").alias("high"))
    ).distinct()
    parts = stage_table(_parts(docs, wanted).distinct(), "text-parts")
    found = _aligned(
        chains.join(parts.withColumnRenamed("words", "a"), ["id", "low", "high"])
        .join(parts.select(F.col("id").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"), F.col("words").alias("b")),
              ["other", "other_low", "other_high"])
    )
    return stage_table(found.where((F.col("equal") >= LEAST_EQUAL) & (F.col("equal") >= LEAST_SHARE * (F.col("end") - F.col("start")))), "stretches")


def _joined(stretches: DataFrame, min_words: int) -> DataFrame:
    """Passages of ``min_words`` or more that stretches close together make up."""
    passage = "sum(int(start > coalesce(reach, -1000) + {0})) over (partition by id order by start, end, other)".format(JOINED_WITHIN)
    return (
        stretches.selectExpr("*", "max(end) over (partition by id order by start, end, other rows between unbounded preceding and 1 preceding) reach")
        .selectExpr("*", f"{passage} passage")
        .groupBy("id", "passage")
        .agg(F.min("start").alias("first_word"), (F.max("end") - 1).alias("last_word"),
             (F.max("end") - F.min("start")).alias("n_words"),
             (F.sum("equal") / F.sum(F.col("end") - F.col("start"))).alias("equal_share"),
             F.sort_array(F.collect_set("other")).alias("match_doc_ids"))
        .where(F.col("n_words") >= min_words).drop("passage")
    )


def _open_places(seeds: DataFrame, found: DataFrame) -> DataFrame:
    """For each text, where its seeds outside the passages ``found`` stand: ``(id, places)``."""
    passages = found.groupBy("id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("found"))
    inside = F.exists("found", lambda f: F.col("x").between(f["first_word"], f["last_word"]))
    return (
        seeds.select("id", "x").join(passages, "id", "left").where(F.col("found").isNull() | ~inside)
        .groupBy("id").agg(F.collect_set("x").alias("places"))
    )


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of ``min_words`` words or more that a text shares with texts of smaller ids.

    Returns ``(id, first_word, last_word, n_words, equal_share, match_doc_ids)``: word positions from 0, the
    share of words that are equal, and the documents that have the passage first. The
    document with the smallest id has no row for the passage. What a text repeats only within itself is not reported. Case of A to Z is ignored. Rows without an id,
    null texts and texts shorter than a seed have no passages. Of repeated ids, each text counts, and
    equal rows give one result.

    Each seed is matched with the first text that has it, and once more with the first one that has it in the same surroundings if that
    led to no passage. So ``match_doc_ids`` need not list all texts that have a passage.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = LEAST_BUCKETS + size // BUCKET_CHARS
    matches = lambda seeds: seeds.where("id <> other").select("id", "other", "y", "x")
    seeds = stage_table(_repeated(_seeds(docs, buckets)), "repeated-seeds")
    stretches = _stretches(docs, matches(seeds))
    left = _open_places(seeds, _joined(stretches, min_words))
    again = _repeated(_seeds_in_place(docs.join(left, "id"), buckets))
    more = _stretches(docs, matches(again).distinct())
    found = _joined(stretches.unionByName(more).distinct(), min_words)
    return found.withColumnRenamed("id", id_col)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier documents."""
    return repeated_passages(read_table(spark, folder, "documents"))


def cut_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the passages that they repeat from texts of smaller ids.

    Texts with nothing to cut stay as they are. A text that only repeats others goes altogether.
    """
    found = repeated_passages(docs, min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "last_word")).alias("__cuts")
    )
    kept = F.filter(
        words_with_gaps(F.col("text")),
        lambda w, i: ~F.exists("__cuts", lambda c: i.between(c["first_word"], c["last_word"])),
    )
    cut = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return (
        docs.join(found, "doc_id", "left").withColumn("text", cut)
        .where("__cuts is null or text <> ''").select(*docs.columns)
    )
