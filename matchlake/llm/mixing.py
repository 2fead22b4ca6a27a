"""Mix documents from several sources so that each source reaches a target size.

Targets follow the sources' weights, but none exceeds a number of epochs of its
source; what a source can't take is shared among the others by weight.  A target
of 1.4 epochs is one complete pass over the source and a selection of documents
for the remaining 0.4.  The selection is Efraimidis-Spirakis sampling: every
document draws an exponential key divided by its quality weight, and documents
enter in key order until the budget is full.

Keys come from a hash of the document id, so a rerun takes the same documents.
The running sum over a source is found in two steps, first over ranges of keys
and then inside the one range where the budget ends, so a source with a third
of all documents is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import written

TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
WEIGHT_CYCLE = (3, 1, 2)
#: Ranges for each unit of a key's logarithm.
KEY_RANGES = 1 << 11


def source_targets(sizes: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sorted by the weight share at which they are full, the sources that are
    full come first.  The level (target per unit of weight) is right for the first source
    that is not full, and is smaller wherever another one is taken for it.
    """
    limit = F.col("source_size") * max_epochs
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * min(total_share, max_epochs)
    free = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / free
    return sizes.withColumn("level", level).withColumn(
        "target", F.least(limit, F.max("level").over(whole) * F.col("weight"))
    ).drop("level")


def cycle_weights(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight`` to one row per source: the cycle's values in the order of the sources' names, NULL last."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in cycle]), place + 1))


def sampling_key(id_column: Column, quality: Column, seed: int = 0) -> Column:
    """An exponential key divided by the quality weight; smaller keys enter first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(quality, F.lit(1e-6))


def key_range(key: Column) -> Column:
    """The range of a sampling key, in key order.

    No unit of the logarithm holds more than 1/e of the keys, whatever their quality
    weights, so no range holds much more than 1 / (e * KEY_RANGES) of a source.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-18))) * KEY_RANGES)


def measured_documents(documents: DataFrame, id_column: str, text_column: str, source_column: str, *others: Column) -> DataFrame:
    """``id``, ``source``, ``size`` and sampling ``key`` of every document, after any other columns."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    measured = documents.select(
        *others, F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), symbols.alias("symbols")
    )
    quality = F.greatest(F.lit(0.1), 1 - F.col("symbols") / F.greatest("size", F.lit(1)))
    return measured.withColumn("key", sampling_key(F.col("id"), quality)).drop("symbols")


def source_limits(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's selection ends: complete ``passes``, the ``budget`` beyond them, and the range (``cut``) where it is used up.

    ``documents`` has ``id``, ``source``, ``size`` and ``key``; ``targets`` has
    ``source``, ``source_size`` and ``target``.  The source is named ``s`` in the result.
    """
    passes = F.floor(F.col("target") / F.col("source_size"))
    budgets = written(
        targets.select(
            F.col("source").alias("s"), "source_size", "target",
            F.when(F.col("source_size") > 0, passes).otherwise(0).cast("long").alias("passes"),
        ).withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")),
        "budgets",
    )
    ranged = documents.withColumn("range", key_range(F.col("key")))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    cuts = written(
        sums.join(budgets, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("range_size") > F.col("budget")))
        .groupBy("s")
        .agg(F.min("range").alias("cut"), F.min_by("before", "range").alias("before")),
        "cuts",
    )
    return written(
        budgets.join(cuts.withColumnRenamed("s", "c"), F.col("s").eqNullSafe(F.col("c")), "left").drop("c"), "limits"
    )


def epochs_by_range() -> Column:
    """How often a document is taken whose range and source's limits are known; in the range of the cut, at least so often."""
    return F.col("passes") + ((F.col("budget") > 0) & (F.col("cut").isNull() | (F.col("range") < F.col("cut")))).cast("long")


def take_documents(documents: DataFrame, limits: DataFrame) -> DataFrame:
    """Add to each document how often the mix takes it (``epochs``), and how often by its range alone (``by_range``).

    ``documents`` should be a written table, as it is read several times.
    """
    ranged = documents.withColumn("range", key_range(F.col("key")))
    found = ranged.join(limits, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumn("by_range", epochs_by_range())
    inside = found.where(F.col("range") == F.col("cut"))
    running = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = (F.col("before") + F.sum("size").over(running) - F.col("size") / 2 <= F.col("budget")).cast("long")
    inside = inside.withColumn("epochs", F.col("passes") + extra)
    outside = found.where(F.col("cut").isNull() | (F.col("range") != F.col("cut"))).withColumn("epochs", F.col("by_range"))
    return inside.unionByName(outside).drop("range", "cut", "before", "budget", "passes")


def _limited(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> tuple[DataFrame, DataFrame]:
    """The measured documents and their sources' limits, both written."""
    measured = written(measured_documents(documents, id_column, text_column, source_column), "sizes")
    sizes = written(measured.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    return measured, source_limits(measured, source_targets(cycle_weights(sizes)))


def mix_sources(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """How many words of each document the mix takes, one row per input row.

    A document's size is its number of words (0 for a NULL text), a NULL source is a
    source of its own, and the quality weight falls with the number of symbols per word.
    Other columns are ignored.
    """
    measured, limits = _limited(documents, id_column, text_column, source_column)
    taken = take_documents(measured, limits)
    return taken.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", "epochs", (F.col("epochs") * F.col("size")).alias("taken")
    )


def repeat_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents with their columns unchanged, each as many times as the mix takes it.

    Rows that share an id are taken equally often, as often as the mix takes any of them.

    Documents stay where they are: nearly all are decided by their own key and the limits of their source.  Only the ids of
    the others, in the ranges where budgets end or shared by unlike documents, are looked up.
    """
    measured, limits = _limited(documents, id_column, text_column, source_column)
    by_id = take_documents(measured, limits).groupBy(F.col("id").alias("other_id")).agg(
        F.max("epochs").alias("other_epochs"), F.min("by_range").alias("least"), F.max("by_range").alias("most")
    )
    others = written(by_id.where("least != other_epochs OR most != other_epochs").select("other_id", "other_epochs"), "epochs")
    row = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    ranged = measured_documents(documents, id_column, text_column, source_column, row).withColumn("range", key_range(F.col("key")))
    # Sources are ranked in one task before, so their limits are few.
    found = ranged.join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("s")), "left").select("row", "id", epochs_by_range().alias("epochs"))
    joined = found.join(others, F.col("id").eqNullSafe(F.col("other_id")), "left")
    taken = joined.select("row", F.coalesce("other_epochs", "epochs").cast("int").alias("epochs")).where("epochs > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all rows of a folder's ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
