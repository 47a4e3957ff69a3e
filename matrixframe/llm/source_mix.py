"""Mixing sources to target weights, in fixed-length blocks dealt over output shards.

The words of each source's documents, one after another, are packed into blocks of equal length.
A target fixes how many block slots a source gets. A slot goes to a pseudorandom shard, which
draws each shard's counts of the sources from a multinomial distribution while every
source keeps its total. A source's slots run through a pseudorandom permutation of its blocks, then
through another, so no block comes again before all have come. Blocks are joined to slots by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrixframe.llm.text import word_count, words_with_gaps
from matrixframe.operators.offsets import running_start
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 512
SLOTS_PER_SHARD = 4096
_SLOTS_PER_TASK_ROW = 4096
#: Primes for the steps of permutations; one that does not divide the number of blocks visits all of them.
_PRIMES = (1000000007, 1000000009, 1000000021, 1000000033, 1000000087, 1000000093, 1000000097, 1000000103)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to rows ``(source, source_size)``, one a source.

    The weights go to the sources in code point order, null last, again and again. All sizes together are shared by weight.
    No target passes ``max_repeats`` times its source's size; what is over goes to the others by weight. So each
    target is ``least(limit, level * weight)``. If the sources with the least limits for their
    weight are at their limits, the level is what is left by the weights left. That never exceeds the true level,
    and equals it for the right set of sources, so the level is the maximum over all such sets.
    """
    named = Window.orderBy(F.col("source").isNotNull().desc(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))).cast("int") + 1)
    rows = sizes.withColumn("source_no", F.row_number().over(named)).withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))
    rows = rows.withColumn("level", left / weights_left)
    rows = rows.withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
    return rows.select("source", "source_size", "source_no", "target")


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """``(source_no, shard, block, taken)``: which block fills each slot, and how many of its words are taken."""
    size, blocks = F.col("source_size"), F.ceil(F.col("source_size") / block_words)
    wanted = F.round("target").cast("long")
    per = targets.where("source_size > 0").select(
        "source_no", size.alias("size"), blocks.alias("blocks"), F.floor(size / block_words).alias("whole"), wanted.alias("wanted"),
        (F.floor(wanted / size) * blocks + F.ceil(F.pmod(wanted, size) / block_words)).alias("slots"),
    )
    per = per.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SLOTS_PER_SHARD))
    # Long runs of slot numbers are dealt out before they are listed.
    runs = (
        per.where("slots > 0")
        .withColumn("run", F.explode(F.sequence(F.lit(0), ((F.col("slots") - 1) / _SLOTS_PER_TASK_ROW).cast("long"))))
        .repartition("source_no", "run")
    )
    first = F.col("run") * _SLOTS_PER_TASK_ROW
    listed = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + _SLOTS_PER_TASK_ROW, F.col("slots")) - 1)))
    turn, place = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    listed = listed.withColumn("turn", turn).withColumn("place", place)
    # The last, shorter block always comes last in its turn; the whole ones are permuted.
    at = F.pmod(F.xxhash64("source_no", "turn"), F.lit(len(_PRIMES))).cast("int")
    usable = F.filter(F.array(*map(F.lit, _PRIMES)), lambda p: F.pmod(F.greatest("whole", F.lit(1)), p) != 0)
    step = F.element_at(usable, F.pmod(at, F.size(usable)) + 1).cast("decimal(12,0)")
    moved = F.pmod(F.col("place").cast("decimal(19,0)") * step + F.pmod(F.xxhash64("turn", "source_no"), "blocks"), F.greatest("whole", F.lit(1)).cast("decimal(19,0)"))
    rest = F.col("wanted") - F.col("turn") * F.col("size") - F.col("place") * block_words
    # Spark would take the listed slots for as few rows as there are sources, and broadcast them.
    return listed.hint("merge").select(
        "source_no", F.pmod(F.xxhash64("source_no", "slot"), "shards").alias("shard"), "slot",
        F.when(F.col("place") < F.col("whole"), moved.cast("long")).otherwise(F.col("place")).alias("block"),
        F.least(rest, F.lit(block_words)).alias("taken"),
    )


def _pieces(docs: DataFrame, block_words: int, text: Column | None) -> DataFrame:
    """The part of each document in each block: ``at`` words into the block, ``n`` words, and its text if asked for."""
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)

    def piece(block: Column) -> Column:
        low = F.greatest(block * block_words, F.col("start"))
        n = F.least((block + 1) * block_words, F.col("start") + F.col("size")) - low
        fields = [block.alias("block"), (low - block * block_words).alias("at"), n.alias("n")]
        if text is not None:
            fields.append(F.array_join(F.slice("tokens", (low - F.col("start") + 1).cast("int"), n.cast("int")), "").alias("piece"))
        return F.struct(*fields)

    kept = [c for c in docs.columns if c != "text"]
    if text is not None:
        docs = docs.withColumn("tokens", words_with_gaps(text))
    return docs.where("size > 0").select(*kept, F.explode(F.transform(F.sequence(first, last), piece)).alias("p")).select(*kept, "p.*")


def _placed(docs: DataFrame, weights: tuple[int, ...], max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Targets of the sources, and a function's worth of columns: ``docs`` with ``size``, ``source_no`` and ``start``."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sizes = stage_table(sizes, "source-sizes")
    rows = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    targets = stage_table(source_targets(sizes.drop("rows"), weights, max_repeats), "source-targets")
    numbers = targets.select(F.col("source").alias("named"), "source_no", "source_size", "target")
    placed = docs.join(numbers, docs["source"].eqNullSafe(numbers["named"])).drop("named")
    order = [F.col(c) for c in ("doc_id", "hash") if c in docs.columns]
    return targets, running_start(placed, ["source_no"], order, F.col("size"), "start", rows)


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The mixed corpus: ``shard``, ``slot`` and ``block_at``, then the columns of ``docs`` for each piece of a document.

    ``text`` is the piece, ``n_chars`` its length if ``docs`` has that column. Pieces with the same source and slot form a block, in order of ``block_at``.
    Every source gives its target of words to the word. Texts without words and null texts are in no block.
    """
    columns = docs.columns
    others = F.struct(*(c for c in columns if c not in ("doc_id", "source", "text")), F.lit(0).alias("__none")).alias("rest")
    sized = docs.select("doc_id", "source", "text", others, word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("hash"))
    targets, placed = _placed(sized, weights, max_repeats)
    pieces = _pieces(placed, block_words, F.col("text"))
    mixed = pieces.join(_slots(targets, block_words), ["source_no", "block"]).where(F.col("at") < F.col("taken"))
    rest = (F.col("taken") - F.col("at")).cast("int")
    text = F.when(rest >= F.col("n"), F.col("piece")).otherwise(F.array_join(F.slice(words_with_gaps(F.col("piece")), F.lit(1), rest), ""))
    mixed = mixed.withColumn("text", text)
    own = {"text": F.col("text"), "doc_id": F.col("doc_id"), "source": F.col("source"), "n_chars": F.length("text").cast("long")}
    return mixed.select("shard", "slot", F.col("at").alias("block_at"), *(own.get(c, F.col("rest")[c]).alias(c) for c in columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("hash"))
    targets, placed = _placed(stage_table(docs, "document-sizes"), WEIGHTS, MAX_REPEATS)
    placed = stage_table(placed, "placed-documents")
    pieces = _pieces(placed.select("source_no", "start", "size"), BLOCK_WORDS, None)
    words = F.greatest(F.least(F.col("n"), F.col("taken") - F.col("at")), F.lit(0))
    taken = pieces.join(_slots(targets, BLOCK_WORDS), ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(words).alias("taken"))
    # Of the documents that start at one place, only one has words.
    taken = taken.withColumn("has_words", F.lit(True))
    return placed.withColumn("has_words", F.col("size") > 0).join(taken, ["source_no", "start", "has_words"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The pieces of the mixed corpus with the columns of ``docs`` alone."""
    return mix_sources(docs).select(*docs.columns)
