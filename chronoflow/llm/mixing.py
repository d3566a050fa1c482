"""Mixing the documents of several sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoflow.llm.storage import stored
from chronoflow.sources.tables import read_table

#: The mix holds this share of all words; a source gives at most so many times its words.
SHARE = 1.5
MOST = 2.0
#: Source weights in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Rank bins per source; only the bin in which a source's sample ends is ordered row by row.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def levels(rows: DataFrame, group: Sequence[str], total: Column, weight: Column, cap: Column, order: Sequence[Column]) -> DataFrame:
    """Add ``level`` to the rows of each group, so that the sum of least(cap, level * weight) is ``total``.

    In ``order``, by cap per weight, rows are full up to a point; from there on the rest is shared by weight.
    The level is null where all rows are full.
    """
    whole = Window.partitionBy(*group)
    before = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = whole.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.sum(weight).over(after))
    rows = rows.withColumn("level", level).withColumn("level", F.when(F.col("level") * weight <= cap, F.col("level")))
    return rows.withColumn("level", F.max("level").over(whole))


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: adds ``target`` to one row (source, source_size) per source.

    Sources share ``share`` of all words by weight.  No target exceeds ``most`` times its source; what
    that leaves over is shared by the others.  Works on one row per source, in one task.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double")
    rows = sizes.select("*", weight.alias("weight"), (F.col("source_size") * most).alias("cap"),
                        (F.sum("source_size").over(Window.partitionBy()) * share).alias("total"))
    rows = levels(rows, [], F.col("total"), F.col("weight"), F.col("cap"), [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()])
    return rows.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def measured(docs: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """Add what the mix needs to know of each document.

    mix_size is the number of its words, mix_draw a random number that a rerun repeats.  mix_weight says how
    often the mix takes it compared with others of its source: ``weight``, or by default the logarithm of its
    length, as a longer text has more context to learn from.  Weights are held between 2^-16 and 2^16 and
    rounded to eighths of a power of two; null counts as 1.
    """
    docs = docs.withColumns({"mix_size": word_count(F.col("text")), "mix_draw": F.xxhash64(F.lit(seed), "doc_id", F.md5("text"))})
    weight = F.log2(F.lit(1.0) + F.col("mix_size")) if weight is None else weight.cast("double")
    weight = F.least(F.greatest(F.coalesce(weight, F.lit(1.0)), F.lit(2.0**-16)), F.lit(2.0**16))
    return docs.withColumn("mix_weight", F.pow(F.lit(2.0), F.round(F.log2(weight) * 8) / 8))


def _ranked(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row with its source and weight; its rank is its random odds over the odds of its inclusion.

    rank / (1 + rank), which has the same order, is cut into bins between 0 and 1.
    """
    groups = groups.withColumnsRenamed({"source": "of_source", "mix_weight": "of_weight"})
    rows = rows.join(groups, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("mix_weight") == F.col("of_weight"))).drop("of_source", "of_weight")
    uniform = (F.shiftrightunsigned("mix_draw", 12).cast("double") + 0.5) / 2.0**52
    odds = (uniform / (1 - uniform)) / (F.col("mix_part") / (1 - F.col("mix_part")))
    rows = rows.withColumn("mix_rank", F.when(F.col("mix_part") > 0, odds / (1 + odds)).otherwise(1.0))
    return rows.withColumn("mix_bin", F.least(F.floor(F.col("mix_rank") * BINS), F.lit(BINS - 1)))


ORDER = ("mix_rank", "doc_id", "mix_draw")
#: What ``sampling_plan`` reads of the measured documents.
MEASURES = ("doc_id", "source", "mix_size", "mix_draw", "mix_weight")


def sampling_plan(rows: DataFrame, share: float = SHARE, most: float = MOST, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source and document weight: how often all documents are taken, the odds of one more copy, and where the sample ends.

    ``rows`` are ``measured`` documents.  Within a source, the expected copies of a document are proportional to
    its weight, but never above ``most``, and add up to the source's target.  A document with r expected copies
    is taken floor(r) times for certain.  The rest of r is the probability that one sample of fixed size per
    source includes it: the documents of lowest rank whose words make up the rest of the target, to within half
    a document.
    """
    groups = stored(rows.groupBy("source", "mix_weight").agg(F.sum("mix_size").alias("words")), "mix_weights")
    sizes = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, share, most, weights).withColumnRenamed("source", "of")
    groups = groups.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    weight, cap = F.col("mix_weight") * F.col("words"), F.col("words") * F.lit(most)
    copies = F.least(F.lit(most), F.coalesce(F.col("level") * F.col("mix_weight"), F.lit(most)))
    groups = levels(groups, ["source"], F.col("target"), weight, cap, [F.desc("mix_weight")]).withColumn(
        "copies", F.when(F.col("source_size") > 0, copies).otherwise(0.0))
    groups = groups.withColumns({"mix_whole": F.floor("copies"), "mix_part": F.col("copies") - F.floor("copies")})
    rest = F.sum(F.col("mix_part") * F.col("words")).over(Window.partitionBy("source"))
    groups = stored(groups.withColumn("wanted", rest).drop("words", "level", "copies"), "mix_sources")

    ranked = _ranked(rows.select(*MEASURES), groups).where("mix_part > 0")
    so_far = Window.partitionBy("source").orderBy("mix_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("source", "mix_bin").agg(F.sum("mix_size").alias("words"), F.first("wanted").alias("wanted"))
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).where("before < wanted")
    last = stored(bins.groupBy(F.col("source").alias("of")).agg(
        F.max("mix_bin").alias("last_bin"), F.max_by("before", "mix_bin").alias("before")), "mix_bins")
    # Only the bin in which the sample ends is ordered row by row.
    edge = Window.partitionBy("source").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    inner = ranked.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("mix_bin") == F.col("last_bin")))
    inner = inner.withColumn("middle", F.col("before") + F.sum("mix_size").over(edge) - F.col("mix_size") / 2).where("middle <= wanted")
    ends = inner.groupBy(F.col("of").alias("end_of")).agg(F.max(F.struct(*ORDER)).alias("last_row"))
    plan = groups.join(last.select("of", "last_bin"), F.col("source").eqNullSafe(F.col("of")), "left")
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("end_of")), "left")
    return stored(plan.drop("of", "end_of", "wanted"), "mix_plan")


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add copies, source_size and target to ``measured`` documents: how often the mix takes each.

    A null source is a source of its own.  Texts without words follow their rank like others.  Equal rows are
    taken equally often.  Ranks come from doc_id and text, so a rerun takes the same documents.
    """
    extra = (F.col("mix_part") > 0) & ((F.col("mix_bin") < F.col("last_bin")) | (F.struct(*ORDER) <= F.col("last_row")))
    kept = [c for c in rows.columns if c not in ("source_size", "target", "copies")]
    return _ranked(rows.select(kept), plan).select(
        *kept, "source_size", "target", (F.col("mix_whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int").alias("copies"))


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    rows = stored(measured(read_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text"), "mix_sizes")
    return mixed(rows, sampling_plan(rows)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * F.col("copies")).alias("taken"))
