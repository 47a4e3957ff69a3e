"""Near-duplicate texts: an exact self-join of shingle sets by Jaccard similarity.

Two texts link when ``100 * |A & B| >= percent * |A | B|`` over their sets of
word shingles. Equal sets are folded into one first, so copies cost nothing.

Candidates come from signatures. In one global order, rare shingles before
frequent ones, a set of n shingles that links to another can miss at most
``t = n - ceil(percent * n / 100)`` of its own. So any two linked sets share one of
their first t + 1 shingles. Frequent shingles say little, so a prefix that
runs into them is extended by one, and pairs of frequent shingles are indexed instead of
single ones: with t + 2 shingles, t missing ones leave either one rare shingle or two
frequent ones. Long sets, which would have too many pairs, keep single
shingles; sets near that limit are indexed both ways, so no link is lost.

Each signature's sets are first compared with one of them, which joins large
groups of copies into components in linear work. Only signatures that still
hold several components are then compared across components. Every link kept
is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.batches import list_column, mix, text_chunks, window_hashes
from matrixframe.operators.components import connected_components
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

#: Shingles that this many counted texts hold are frequent.
FREQUENT_FROM = 32
#: As many of the most frequent shingles are put last in the order (512 KB for each task).
MOST_FREQUENT = 65_536
#: Sets that can miss more shingles than this are indexed by single shingles only.
PAIRED_MISSES = 24
#: Bits of the smallest parity sketch, to which all others fold.
SKETCH_BITS = 1024
#: A sketch of half the bits.
FOLD = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x ^ y)"


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, texts in text_chunks(batch.column("text"), fold_case=True):
        hashes, bounds = texts.word_hashes(), texts.word_bounds()
        shingles = window_hashes(hashes, k)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= k:
                yield np.unique(shingles[a : b - k + 1])
            elif b > a:
                yield window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)


def _frequent(docs: DataFrame, k: int) -> np.ndarray:
    """The most frequent shingles. They only steer the order, so counts may be a little low.

    Shingles seen once in a task, or twice in a few million, are left out of the counts, which
    keeps them small whatever the input.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64),) * 2
            held.clear()
            often = n >= (3 if n.sum() > 1_000_000 else 2)
            return pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["h", "n"])

        size = 0
        for batch in batches:
            for s in _sets(batch, k):
                held.append(s)
                size += len(s)
                if size > 4_000_000:
                    yield flush()
                    size = 0
        yield flush()

    rows = (
        docs.select("text").mapInArrow(counts, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "h").limit(MOST_FREQUENT).select("h").toArrow()
    )
    return np.sort(rows.column("h").to_numpy().view(np.uint64))


def _signatures(s: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    n = len(s)
    if n < 2 and percent > 50:  # such a set only links to equal ones
        return s[:0]
    misses = n - -(-percent * n // 100)
    if misses + 2 > n:  # at 50 percent, one shingle links to two
        return s
    common = np.zeros(n, bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
        common = frequent[at] == s
    rare, often = s[~common], s[common]
    if len(rare) > misses:
        return rare[: misses + 1]
    limit = PAIRED_MISSES * 100 // (100 - percent) if percent < 100 else n + 1
    found = [rare]
    if n < limit:
        prefix = often[: misses + 2 - len(rare)]
        i, j = np.triu_indices(len(prefix), 1)
        found.append(mix(prefix[i] + mix(prefix[j])))
    if n >= percent * limit // 100:
        found.append(often[: misses + 1 - len(rare)])
    return np.concatenate(found)


def _sketch(s: np.ndarray) -> np.ndarray:
    """Parities of the set's members by slot: two sets differ in at least as many members as sketches in bits.

    There is about a slot for each member. Slots are a power of two, so a longer sketch folds onto a shorter one.
    """
    slots = 1 << max(SKETCH_BITS.bit_length() - 1, (len(s) - 1).bit_length())
    odd = np.bincount((mix(s) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index(docs: DataFrame, k: int, percent: int, frequent: np.ndarray) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, briefs, signatures = [], [], [], [], []
            for s in _sets(batch, k):
                sizes.append(len(s))
                keys.append(np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64)]).tobytes())
                sketches.append(_sketch(s))
                briefs.append(np.bitwise_xor.reduce(sketches[-1].reshape(-1, SKETCH_BITS // 64)))
                signatures.append(_signatures(s, frequent, percent).view(np.int64))
            yield pa.record_batch(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 *(list_column(c, pa.int64()) for c in (sketches, briefs, signatures))],
                ["id", "n", "set", "sketch", "brief", "signatures"],
            )

    return docs.mapInArrow(rows, "id long, n long, set binary, sketch array<long>, brief array<long>, signatures array<long>")


def _fitted(sets: DataFrame, largest: Column, into: str) -> DataFrame:
    """Replace ``brief`` by ``into``: as many bits as the largest set compared has members, 128 to all of them."""
    half, quarter, eighth = (SKETCH_BITS >> k for k in (1, 2, 3))
    sets = sets.withColumn("half", F.when(largest <= half, F.expr(FOLD.format("brief"))))
    sets = sets.withColumn("quarter", F.when(largest <= quarter, F.expr(FOLD.format("half"))))
    sets = sets.withColumn("eighth", F.when(largest <= eighth, F.expr(FOLD.format("quarter"))))
    return sets.withColumn(into, F.coalesce("eighth", "quarter", "half", "brief")).drop("eighth", "quarter", "half", "brief")


def _overlap_needed(percent: int) -> str:
    return f"ceil({percent} * (na + nb) / {100 + percent}.0BD)"


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Of the candidate pairs ``(a, b)``, those whose sets are similar enough."""
    one, other = (f"if(size({x}) > size({y}), {FOLD.format(x)}, {x})" for x, y in (("sa", "sb"), ("sb", "sa")))
    bits = f"aggregate(zip_with({one}, {other}, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
    of = lambda end, column, name: nodes.select(F.col("node").alias(end), F.col(column).alias(name))
    # Most candidates differ too much in size, which shows before any sketch is moved.
    alike = pairs.join(of("a", "n", "na"), "a").join(of("b", "n", "nb"), "b").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    close = stage_table(
        alike.join(of("a", "sketch", "sa"), "a").join(of("b", "sketch", "sb"), "b")
        .where(f"{bits} <= na + nb - 2 * {_overlap_needed(percent)}")
        .select("a", "b"),
        "similar-sets",
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in _sets(batch, k)]
            yield pa.record_batch([batch.column("id"), list_column(found, pa.int64())], ["id", "members"])

    used = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = docs.join(used, "id", "left_semi").mapInArrow(members, "id long, members array<long>")
    sets = stage_table(sets, "similar-sets")
    shared = F.size(F.array_intersect("ma", "mb"))
    return (
        close.join(sets.select(F.col("id").alias("a"), F.col("members").alias("ma")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("members").alias("mb")), "b")
        .where(100 * shared >= percent * (F.size("ma") + F.size("mb") - shared))
        .select("a", "b")
    )


def similar_texts(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Case of A to Z is ignored. ``component_id`` is the smallest id that can be reached
    over links, the row's own included. A text with fewer words than a shingle is
    one shingle; a null text or one without words has none and links to nothing. Rows with the same id count as one document in links. A row
    with a null id belongs to the component of an equal text, or to none (null). ``percent`` is 50 or more.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = stage_table(_index(docs, shingle_words, percent, _frequent(docs, shingle_words)), "shingle-index")
    folded = stage_table(
        index.where("n > 0").groupBy("set", "n")
        .agg(F.min("id").alias("node"), *(F.first(c).alias(c) for c in ("sketch", "brief", "signatures"))),
        "shingle-sets",
    )
    nodes = folded.where("node is not null").select("node", "n", "sketch", "brief")
    signed = folded.where("node is not null").select(F.explode(F.array_distinct("signatures")).alias("s"), "node")
    if not folded.groupBy("node").count().where("count > 1 and node is not null").isEmpty():
        signed = signed.distinct()  # else two texts with one id would cancel out below
    # Signatures that the same sets hold are one signature.
    shared = (
        signed.groupBy("s").agg(F.min("node").alias("a"), F.bit_xor(F.xxhash64("node")).alias("x"))
        .where(F.col("x") != F.xxhash64("a")).groupBy("a", "x").agg(F.min("s").alias("s"))
    )
    signed = stage_table(signed.join(shared.select("s", "a"), "s"), "shared-signatures")

    first = signed.where("node <> a").select("a", F.col("node").alias("b")).distinct()
    links = stage_table(_verified(first, nodes, docs, shingle_words, percent), "links")
    near = connected_components(links)

    placed = signed.join(near.withColumnRenamed("vertex", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    # Of two sets, both have been compared already.
    mixed = placed.groupBy("s").agg(F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("rows > 2 and low < high")
    # Linked sets differ little in size: they lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log(F.col("n")) / np.log(100 / percent)) if percent < 100 else F.col("n")
    placed = placed.join(mixed.select("s"), "s").drop("a").join(nodes.select("node", "n", "brief", band.alias("band")), "node")
    placed = stage_table(placed, "mixed-signatures")
    left = placed.select("s", F.col("node").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"), "brief",
                         F.col("band").alias("of"), F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"))
    right = placed.select("s", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"), "brief", "band")
    largest = F.pow(F.lit(100 / percent), F.col("band") + 1) if percent < 100 else F.col("band")
    left, right = _fitted(left, largest, "da"), _fitted(right, largest, "db")
    bits = " + ".join(f"coalesce(bit_count(get(da, {i}) ^ get(db, {i})), 0)" for i in range(SKETCH_BITS // 64))
    across = (
        left.join(right, ["s", "band"])
        .where("ca <> cb and (of < band or a < b)")
        .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .where(f"{bits} <= na + nb - 2 * {_overlap_needed(percent)}")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    more = _verified(across, nodes, docs, shingle_words, percent)
    # Copies that share an id with another text join both.
    several = index.where("n > 0").groupBy("id").agg(F.count_distinct("set").alias("sets")).where("sets > 1 and id is not null")
    same_id = index.join(several, "id").join(folded.select("set", "n", "node"), ["set", "n"]).select(F.col("id").alias("a"), F.col("node").alias("b"))
    components = connected_components(links.unionByName(more).unionByName(same_id))
    labels = folded.join(components.withColumnRenamed("vertex", "node"), "node", "left").select(
        "set", "n", F.coalesce("component", "node").alias("component")
    )
    return index.join(labels, ["set", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by nine tenths or more."""
    return similar_texts(read_table(spark, folder, "documents"), shingle_words=3, percent=90)


def keep_one_of_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the smallest id stays.

    Of repeated rows with that id, one stays. Texts without words and rows without an id stay.
    """
    found = similar_texts(docs, shingle_words, percent)
    lost = found.where("n_shingles > 0 and component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(lost, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id is null"))
