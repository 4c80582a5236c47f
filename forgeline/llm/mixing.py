"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a share of the mix by weight, as far as repeating its documents
allows. A source's target is filled with complete passes over its documents first.
What is left is a weighted sample without replacement: documents are ordered by
exponential keys, divided by their quality weights, and taken while the running sum
of their sizes stays within the budget.

The order is global in each source, yet no task sorts a whole source: keys are cut
into equally likely ranges, range totals give each range its place in the running
sum, and only rows of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.llm.tables import WORD_PATTERN, read_table
from forgeline.operators.joins import bounded_broadcast
from forgeline.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
KEY_RANGES = 4096


def source_targets(sources: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (one row per ``source`` with its ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn. Together they get
    ``share`` times all sizes by weight, but none more than ``max_repeats`` times its
    size; what a capped source can't use goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # Filling up by weight caps the sources in the order of cap / weight. ``level`` is the size per
    # unit of weight if just the sources before this one were capped; the first that fits is right.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = ranked.withColumn("total", F.sum("source_size").over(everything) * share).withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    return levels.withColumn("fill", F.max(fits).over(everything)).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("fill") * F.col("weight"), F.col("cap"))).alias("target")
    )


def word_count(text: Column) -> Column:
    """The number of words of ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sampling_key(id_: Column, quality: Column | None, seed: int) -> Column:
    """An exponential random number for a row, with its quality weight as the rate."""
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(F.lit(1.0))
    draw = F.xxhash64(F.lit(seed), F.coalesce(id_.cast("string"), F.lit("")))
    # A uniform number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
        quality: Column | None = None, carry: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per input row: ``row`` (a struct of the columns in ``carry``, all by
    default), ``size`` (by default the number of words in ``text``), ``source_size`` and ``target`` of its source,
    and ``repeats``, which is 0, 1 or 2. ``quality`` is a positive weight; a document of
    twice the weight is about twice as likely to be in a partial pass. The last document
    of a partial pass is taken if more than half of it fits, so a source misses its target
    by half a document at most. Reruns with one ``seed`` agree.

    Null texts have size 0 and documents without a source form a source of their own. A
    null or non-positive ``quality`` counts as 1. Rows repeated with one id stand side by
    side in the order and count separately. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in (docs.columns if carry is None else carry)]).alias("row"),
        docs[f"`{id_col}`"].cast("string").alias("id"),
        docs[f"`{source_col}`"].cast("string").alias("source"),
        (word_count(docs["text"]) if size is None else size).alias("size"),
        sampling_key(docs[f"`{id_col}`"], quality, seed).alias("key"),
    ).withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)))
        .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .select(F.col("source").alias("name"), F.col("range").alias("at"), "source_size", "target", "passes",
                (F.col("target") - F.col("passes") * F.col("source_size") - F.col("before")).alias("left"))
    )
    ordered = Window.partitionBy("source", "range").orderBy("key", "id", "size")
    running = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn("running", running)
        .join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at")))
        .select("row", "size", "source_size", "target",
                (F.col("passes") + (F.col("running") - F.col("size") / 2 < F.col("left")).cast("int")).cast("int").alias("repeats"))
    )


def with_labelled_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_weight``: 2 where labelled good, 0.5 where labelled bad, else 1."""
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("label"))
    weight = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    return docs.join(known, F.col("doc_id") == F.col("labelled_id"), "left").select(*docs.columns, weight.alias("quality_weight"))


def mixed_documents(docs: DataFrame, labels: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with every document as many times as the mix repeats it.

    ``labels`` (``doc_id`` and ``quality``) make good documents likelier to be in a partial pass than bad ones.
    The mix is decided without texts. It comes down to a number of passes per source and the last document of
    the partial pass, and by these the documents are filtered where they are. Rows equal in id and size share
    a place in the order, so they enter together. Other columns may have any names.
    """
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int") if labels is None else labels

    def placed(*carried: Column) -> DataFrame:
        rows = docs.select(*carried, docs["doc_id"], docs["source"].cast("string").alias("source"), word_count(docs["text"]).alias("words"))
        rows = with_labelled_quality(rows, labels)
        key = sampling_key(F.col("doc_id"), F.col("quality_weight"), seed)
        return rows.withColumn("place", F.struct(key.alias("key"), F.col("doc_id").cast("string").alias("id"), "words"))

    narrow = materialize(placed(), "sized-documents")
    decided = mix(narrow, size=narrow["words"], quality=narrow["quality_weight"], carry=["source", "place"], seed=seed)
    last = decided.groupBy("row.source", "repeats").agg(F.max("row.place").alias("last"))
    sources = materialize(
        last.groupBy(F.col("source").alias("name"))
        .agg(F.min("repeats").alias("fewer"), F.max("repeats").alias("more"), F.max_by("last", "repeats").alias("last")), "source-passes",
    )
    repeats = F.when(F.col("place") <= F.col("last"), F.col("more")).otherwise(F.col("fewer"))
    return (
        placed(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
        .join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select("row", repeats.alias("repeats")).where("repeats > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter the training mix."""
    # Words are counted first and once, so that no text moves and later steps read four narrow columns.
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    docs = materialize(with_labelled_quality(docs, read_table(spark, data_dir, "labels")), "sized-documents")
    return mix(docs, size=docs["words"], quality=docs["quality_weight"], carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
