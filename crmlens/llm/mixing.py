"""Mixing the sources of a corpus to target weights by repeating documents.

Each source has a target share of the corpus, in words. Its repetition rate
is target / size; a document is emitted floor(rate) times, plus once more
with probability equal to the fraction, decided by a hash of its key and a
seed. Of several seeds, each source takes the one whose total comes closest to
its target, so that few or very uneven documents don't push it off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import fresh_name, read, word_count, written

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MAX_REPEATS = 3.0
SEEDS = 64


def targets(sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Each source's target: its weight's share of all sizes, at most max_repeats times its size.

    What a source can't take is shared out again among the others by weight.
    """
    out = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    rest = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / total > max_repeats * sizes[i]]
        for i in full or open_:
            out[i] = max_repeats * sizes[i] if full else rest * weights[i] / total
        if not full:
            break
        rest -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def _draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the key and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), 11)
    return bits.cast("double") * F.lit(2.0**-53)


def mixture(sizes: DataFrame, key: str, source: str, size: str, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The recipe: a row for each source with source_size, target, rate and seed.

    `sizes` is read twice and should be a written table. One row for each
    source reaches the driver; sources are ordered by code point, NULL last.
    """
    by_source = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")).collect()
    rows = sorted(by_source, key=lambda r: (r["source"] is None, r["source"] or ""))
    weight = [weights[i % len(weights)] for i in range(len(rows))]
    goals = targets([r["source_size"] or 0 for r in rows], weight, max_repeats)
    plan = [(r["source"], r["source_size"] or 0, t, t / r["source_size"] if r["source_size"] else 0.0) for r, t in zip(rows, goals, strict=True)]
    recipe = sizes.sparkSession.createDataFrame(plan, "source string, source_size long, target double, rate double")
    part = F.col("rate") - F.floor("rate")
    tried = (
        sizes.select(F.col(source).alias("own"), F.col(key).alias("key"), F.col(size).alias("size"))
        .join(recipe, F.col("own").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "rate")
        .agg(*(F.sum(F.when(_draw(F.col("key"), s) < part, F.col("size")).otherwise(0)).alias(f"extra_{s}") for s in range(SEEDS)))
    )
    missed = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"extra_{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)]
    chosen = tried.select("source", "source_size", "target", "rate", F.array_min(F.array(*missed))["seed"].alias("seed")).collect()
    return sizes.sparkSession.createDataFrame(chosen, "source string, source_size long, target double, rate double, seed int")


def with_copies(df: DataFrame, recipe: DataFrame, key: str, source: str) -> DataFrame:
    """`df` with source_size, target and `copies`, how often the mix takes each row."""
    held = fresh_name(df, "mix_source")
    joined = df.drop("source_size", "target", "copies").join(recipe.withColumnRenamed("source", held), F.col(source).eqNullSafe(F.col(held)), "left")
    extra = _draw(F.col(key), F.col("seed")) < F.col("rate") - F.floor("rate")
    copies = F.coalesce(F.floor("rate") + extra.cast("int"), F.lit(0)).cast("int")
    return joined.select(*df.drop("source_size", "target", "copies").columns, "source_size", "target", copies.alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, written and read back."""
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    A NULL source counts as a source of its own; documents without words have
    size 0, and a source of such documents is left out. Rows with equal doc_id
    are taken equally often. An empty table gives an empty one.
    """
    recipe = mixture(document_sizes(docs), "doc_id", "source", "size")
    times = with_copies(docs.select("doc_id", "source", F.struct("*").alias("row")), recipe, "doc_id", "source")
    return times.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = document_sizes(read(spark, folder, "documents"))
    mixed = with_copies(sizes, mixture(sizes, "doc_id", "source", "size"), "doc_id", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
