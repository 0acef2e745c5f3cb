"""Mix sources to target weights using hash-based sampling.

Every document has a deterministic hash position. A mix repeats each source for a number of full epochs, then adds
one more copy of the documents below a threshold. The threshold comes from a histogram of token counts by position.
Only the boundary bucket is refined, so documents are never sorted. A larger budget only raises thresholds, so each
mix is a superset of all smaller ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.columns import to_valid_utf8, unwrap_row, words_of, wrap_row
from gustline.operators.skew import null_safe_join, lookup
from gustline.workspace import materialize

_POSITION_BITS = 60
_BUCKET_BITS = 12


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count) for every row. A null text has size 0."""
    size = F.size(words_of(to_valid_utf8("text"))).cast("bigint")
    return materialize(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )


def cyclic_weights(df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    order = F.asc_nulls_last("source")
    sources = df.select("source").distinct().repartitionByRange(order)
    partitioned = materialize(sources.withColumn("part", F.spark_partition_id()))
    preceding_count = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", preceding_count.alias("offset"))
    )
    rank = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[rank % len(cycle)]
    return partitioned.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and the partial-epoch ``threshold`` per budget and source.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. A budget is a multiple of the total corpus size and is
    allocated in proportion to ``weights``. Each target is capped at ``max_epochs`` times the source size; the
    excess is redistributed by weight, or left unspent if all sources are capped. The sampled size of a source
    matches its target to within half of one document.

    Null is treated as a regular source, a null size counts as 0, and a source without a positive weight is not
    sampled. Rows of a source with the same ``doc_id``, including null, are selected or skipped together.
    """
    df = sizes.select(
        "source",
        F.coalesce("size", F.lit(0)).alias("size"),
        _hash_position(F.lit(seed)).alias("position"),
    )
    shift = _POSITION_BITS - _BUCKET_BITS
    histogram = materialize(_histogram(df, shift))
    totals = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = null_safe_join(totals, source_weights, ["source"], "left")
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = reduce(
        DataFrame.unionByName,
        [_allocate_budget(sources, budget, max_epochs) for budget in budgets],
    )

    remainders = targets.filter("rest > 0").select(
        "budget", "source", "rest", F.lit(0).cast("bigint").alias("parent")
    )
    boundaries = _find_boundary_buckets(remainders, histogram)
    while not boundaries.filter("first < last").isEmpty():
        buckets = boundaries.select("source", "parent").distinct()
        df = df.withColumn("parent", F.shiftright("position", shift))
        df = materialize(lookup(df, buckets, ["source", "parent"], "semi"))
        shift -= _BUCKET_BITS
        boundaries = _find_boundary_buckets(
            boundaries.select(remainders.columns), _histogram(df, shift)
        )

    round_up = (2 * F.col("rest") > F.col("size")).cast("bigint")
    thresholds = boundaries.select(
        "budget", "source", (F.col("first") + round_up).alias("threshold")
    )
    plan = null_safe_join(
        targets.drop("rest"), thresholds, ["budget", "source"], "left"
    ).fillna(0, "threshold")
    return materialize(plan.withColumn("seed", F.lit(seed)))


def with_copies(df: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and each row's number of ``copies`` in the mix, to ``df``.

    Existing columns with these names are replaced. Rows whose source is missing from the plan get zero copies.
    """
    keyed = wrap_row(df, source=F.col("source").cast("string"), doc_id=F.col("doc_id"))
    joined = lookup(keyed, plan.filter(F.col("budget") == budget), ["source"], "left")
    copies = F.col("epochs") + (
        _hash_position(F.col("seed")) < F.col("threshold")
    ).cast("int")
    return unwrap_row(
        joined,
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.coalesce(copies, F.lit(0)),
    )


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the plan specifies."""
    counted = with_copies(
        wrap_row(docs, source=F.col("source"), doc_id=F.col("doc_id")), plan, budget
    )
    return counted.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _hash_position(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed, F.col("doc_id").cast("bigint")), 64 - _POSITION_BITS
    )


def _histogram(df: DataFrame, shift: int) -> DataFrame:
    """Sum tokens by source and position bucket, with the running total ``before`` each bucket in its ``parent``."""
    buckets = df.groupBy("source", F.shiftright("position", shift).alias("bucket")).agg(
        F.sum("size").alias("size"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    parent_window = Window.partitionBy("source", "parent").orderBy("bucket")
    with_parents = buckets.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
    return with_parents.withColumn(
        "before", F.sum("size").over(parent_window) - F.col("size")
    )


def _find_boundary_buckets(remainders: DataFrame, histogram: DataFrame) -> DataFrame:
    """Return the bucket containing each ``rest`` cutoff as the next ``parent``, with the tokens to sample from it."""
    remaining = F.col("rest") - F.col("before")
    matched = null_safe_join(histogram, remainders, ["source", "parent"]).filter(
        (remaining >= 0) & (remaining < F.col("size"))
    )
    return materialize(
        matched.select(
            "budget",
            "source",
            remaining.alias("rest"),
            F.col("bucket").alias("parent"),
            "size",
            "first",
            "last",
        )
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the tokens per unit of weight until no more sources hit their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    level, prev_capped = 0.0, None
    while True:
        is_capped = weight * level >= size * max_epochs
        unspent = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, size * max_epochs).otherwise(0)
        )
        n_capped, next_level = sources.agg(
            F.count_if(is_capped),
            F.try_divide(unspent, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_capped = n_capped
    target = F.least(weight * level, (size * max_epochs).cast("double"))
    tokens = F.round(target).cast("bigint")
    epoch_size = F.greatest(size, F.lit(1))
    return sources.select(
        F.lit(float(budget)).alias("budget"),
        "source",
        "source_size",
        target.alias("target"),
        ((tokens - tokens % epoch_size) / epoch_size).cast("int").alias("epochs"),
        (tokens % epoch_size).alias("rest"),
    )
