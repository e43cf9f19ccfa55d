"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Among all document sampling rates that meet each source's target word count, those closest in relative
entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one tilt per source.
The tilts minimise the convex dual, whose gradient is each source's expected word count minus its target.
Newton's method solves for them with one aggregation per iteration. Sources are never collected to the driver.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.hashing import row_hash
from tideline.llm.columns import WORD_PATTERN, null_to_empty, rank_in_class
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join, add_row_numbers

# Newton's method stops once every source is within this relative error; rounding corrects the residual.
TOLERANCE = 1e-3

# A Newton step outside the bracket falls back to bisection, so this many steps reach double precision.
MAX_STEPS = 100

ROW_KEY = ["doc_id", "row_hash"]

# Documents in the same size class share a sampling rate.
SIZE_CLASS_KEY = ["source", "size"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, null last."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    numbered = add_row_numbers(sources, ["unnamed", "source"], "place", first=0)
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, using water-filling to redistribute the excess of capped sources."""
    weight = F.col("weight")
    size = F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight >= max_copies * size
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(words_per_weight * weight, (max_copies * size).cast("double")),
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - max_copies * capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return F.when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        F.exp(exponent)
    )


def _solve_tilts(
    classes: DataFrame, targets: DataFrame, max_copies: int, workspace: Workspace
) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``. ``low`` and ``high`` bracket it because every size is at least 1."""
    target = F.col("target")
    tilt = F.col("tilt")
    residual = F.col("gap")
    log_ratio = F.log(F.greatest(F.try_divide(target, "source_size"), F.lit(1e-300)))
    initial_tilt = F.when(
        (target >= max_copies * F.col("source_size")) | (target == 0), log_ratio
    ).otherwise(log_ratio * F.col("source_size") / F.col("squares"))
    bracket = {"low": F.least(log_ratio, F.lit(0.0)), "high": F.log(F.lit(max_copies))}
    state = targets.withColumns({"tilt": initial_tilt, **bracket})
    state_columns = ["source", "source_size", "target", "tilt", "low", "high"]
    expected_words = F.col("docs") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.sum(
        F.when(_sampling_rate(max_copies) < max_copies, expected_words * F.col("size"))
    )
    for step in range(MAX_STEPS):
        sums = skew_safe_join(classes, state.select(state_columns), ["source"]).groupBy(
            state_columns
        )
        sums = sums.agg(
            (F.sum(expected_words) - target).alias("gap"), curvature.alias("curvature")
        )
        low = F.when(residual < 0, tilt).otherwise(F.col("low"))
        high = F.when(residual > 0, tilt).otherwise(F.col("high"))
        newton_tilt = tilt - F.try_divide(residual, "curvature")
        is_unconverged = F.abs(residual) > TOLERANCE * target + 0.5
        next_tilt = (
            F.when(~is_unconverged, tilt)
            .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        prev_state = state
        state, num_unconverged = workspace.keep_counting(
            sums.withColumns({"tilt": next_tilt, "low": low, "high": high}),
            "tilts",
            where=is_unconverged,
        )
        if step:
            workspace.release(prev_state)
        if not num_unconverged:
            break
    return state.select("source", "source_size", "target", "tilt")


def _round_class_rates(classes: pa.Table) -> pa.Table:
    """For one source, add ``rounded_up``: the number of documents in each size class whose rate is rounded up.

    The word count error is carried from longer documents to shorter ones, which can compensate for it, and
    no class leaves more error than the shorter classes can absorb. A source of n words has fewer than
    sqrt(2 n) classes.
    """
    classes = classes.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        classes[name].to_numpy() for name in ("size", "docs", "rate")
    )
    roundable_counts = np.where(rates % 1 > 0, doc_counts, 0)
    expected_after, capacity_after = (
        np.cumsum(words[::-1])[::-1] - words
        for words in (doc_counts * sizes * (rates % 1), roundable_counts * sizes)
    )
    deficit = classes["target"][0].as_py() - float(
        np.floor(rates) @ (doc_counts * sizes)
    )
    rounded_up = np.zeros(len(classes), np.int64)
    for idx in np.flatnonzero(roundable_counts * sizes):
        size = sizes[idx]
        ideal_count = np.clip(
            (deficit - expected_after[idx]) / size, 0, roundable_counts[idx]
        )
        candidates = np.array([math.floor(ideal_count), math.ceil(ideal_count)])
        remaining = deficit - candidates * size
        unrecoverable_error = np.abs(
            remaining - np.clip(remaining, 0, capacity_after[idx])
        )
        rounded_up[idx] = candidates[
            np.lexsort((np.abs(candidates - ideal_count), unrecoverable_error))[0]
        ]
        deficit -= rounded_up[idx] * size
    return classes.append_column("rounded_up", pa.array(rounded_up))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    workspace = Workspace(docs.sparkSession)
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = workspace.keep(
        docs.select("doc_id", row_hash(docs.schema).alias("row_hash"), "source", size),
        "sizes",
    )
    classes = workspace.keep(
        doc_sizes.groupBy(SIZE_CLASS_KEY).agg(F.count("*").alias("docs")), "classes"
    )

    class_words = F.col("docs") * F.col("size")
    totals = classes.groupBy("source").agg(
        F.sum(class_words).alias("source_size"),
        F.sum(class_words.cast("double") * F.col("size")).alias("squares"),
    )
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = skew_safe_join(totals, source_weights, ["source"], "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    targets = _allocate_budget(workspace.keep(sources, "sources"), budget, max_copies)
    tilts = _solve_tilts(classes, targets, max_copies, workspace)

    rate = F.when(F.col("target") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    class_rates = skew_safe_join(classes, tilts, ["source"]).withColumn("rate", rate)
    schema = class_rates.withColumn("rounded_up", F.col("docs")).schema
    rounded_rates = workspace.keep(
        class_rates.groupBy("source").applyInArrow(_round_class_rates, schema), "rates"
    )
    ranked = rank_in_class(
        skew_safe_join(doc_sizes, rounded_rates, SIZE_CLASS_KEY),
        SIZE_CLASS_KEY,
        F.col("docs"),
        F.col("row_hash"),
    )
    return ranked.withColumn(
        "copies", F.floor("rate") + (F.col("rank") < F.col("rounded_up")).cast("long")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``rate`` and ``copies``.
    Sizes are word counts. ``budget`` times the total word count is split among the sources by their ``weight`` in
    ``weights``. A target is capped at ``max_copies`` times its source's size, and the excess goes to the other sources.
    ``copies`` is ``rate`` rounded down or up, and ``taken`` is ``copies * size``. The plan is deterministic.

    A null source is treated like any other. A source with no positive weight or no words is not sampled.
    A null or empty text has size 0 and is kept once if its source is sampled. Duplicate rows and rows with
    a null id are each counted. Empty input gives empty output.

    Other columns may have any name. Texts are never truncated; a task needs a few times
    a text's size in memory.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = _build_mix_plan(docs, weights, budget, max_copies)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample ``docs``, emitting each row the number of times given by ``plan_mix``."""
    plan = _build_mix_plan(docs, weights, budget, max_copies).filter("copies > 0")
    copy_counts = plan.groupBy(ROW_KEY).agg(F.sum("copies").alias("copies"))
    keyed_rows = docs.select(
        "doc_id", row_hash(docs.schema).alias("row_hash"), F.struct("*").alias("row")
    )
    combined = keyed_rows.unionByName(copy_counts, allowMissingColumns=True)
    rows_with_counts = combined.groupBy(ROW_KEY).agg(
        F.first("row", ignorenulls=True).alias("row"), F.sum("copies").alias("copies")
    )
    return rows_with_counts.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")
