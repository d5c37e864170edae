"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies. Rates stay as close to 1 as
possible in relative entropy, subject to each source meeting its token target (Hainmueller, "Entropy
Balancing for Causal Effects", 2012). The solution is min(cap, exp(tilt * size)) with one tilt per
source, found by minimizing the convex dual with Newton's method.

Documents with the same source and size form a stratum and share a rate. Solving and rounding run on
per-stratum counts, so only the final step shuffles the documents. Only totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    pmod,
    sequence,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.rows import quoted_col, salt_skewed_hashes, unwrap_rows, wrap_rows
from smeltery.operators.joins import MAX_SALTED_KEYS, lookup
from smeltery.scratch import materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_CORRECTIONS = 3
_MAX_CELLS = 1 << 16
# Large enough to push the rate of every non-empty document to the cap, or to 0 if negated.
_MAX_ABS_TILT = 1_000.0


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return each distinct `source` with a `weight` assigned round-robin from `weight_cycle`.

    Sources are sorted by code point, nulls last, and numbered within range partitions. Only the row
    counts, one per shuffle partition, are moved to a single task, so no task holds all sources.
    """
    sort_order = asc_nulls_last("source")
    sources = (
        docs.select(quoted_col(source_col).alias("source"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    partitioned = materialize(sources.withColumn("range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("before"))
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
    weight = lit([*map(float, weight_cycle)])[
        (col("before") + row_number - 1) % len(weight_cycle)
    ]
    return partitioned.join(broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    budget: float = 1.0,
    max_copies: int = 3,
    cell_rows: int = 500,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, the sampling `rate` and `copies`.

    A total of `budget` times the sum of all sizes is split across sources by their `weight` in
    `weights`. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the others. Null is treated as a regular source. Multiple weights for a source
    are summed, and a source without a positive weight gets a target of 0. Null or negative sizes
    are treated as 0, and such rows keep exactly one copy.

    `copies` is the rate rounded down or up so that each source is close to its target, usually
    within the size of one of its shorter documents. A hash of the `key` columns deterministically
    selects which documents of each size are rounded up. Keys may be null or duplicated; each row is
    counted separately. Documents are never split, however long, and empty input gives empty output.
    Input columns are preserved, except that added columns overwrite any with the same name.
    """
    rows = wrap_rows(
        docs,
        # Null struct fields compare equal, so wrapping the source makes the join key null-safe.
        source=struct(quoted_col(source_col).cast("string").alias("name")),
        size=greatest(size.cast("long"), lit(0)),
        hash=xxhash64(*map(quoted_col, key)),
    )
    strata = materialize(rows.groupBy("source", "size").agg(count("*").alias("docs")))
    sources = _with_targets(_source_sizes(strata, weights), budget, max_copies)
    strata_with_tilts = lookup(
        strata, _solve_tilts(strata, sources, max_copies), "source"
    )
    quotas = materialize(
        _round_classes(strata_with_tilts.withColumn("rate", _sampling_rate(max_copies)))
    )
    allocated = _allocate_copies(
        salt_skewed_hashes(rows, "hash", cell_rows), quotas, cell_rows
    )
    output_cols = ("size", "source_size", "target", "rate", "copies")
    return unwrap_rows(allocated, **{name: col(name) for name in output_cols})


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    sampled = mixed_docs.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _source_sizes(strata: DataFrame, weights: DataFrame) -> DataFrame:
    source_key = struct(col("source").cast("string").alias("name")).alias("source")
    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = strata.groupBy("source").agg(
        expr("sum(docs * size) AS source_size"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(nullif(size, 0)) AS longest"),
        expr(
            "try_divide(sum(double(docs) * size * size), sum(docs * size)) AS typical"
        ),
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    return materialize(
        sizes.join(source_weights, "source", "left").withColumn("weight", weight)
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's token `target` by water-filling.

    The level (tokens per unit of weight) rises until uncapped sources absorb the remaining budget.
    """
    cap = max_copies * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = next_level


def _solve_tilts(strata: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt` with Newton's method, bracketed by `low` and `high`."""
    log_ratio = log(try_divide("target", "source_size"))
    saturated_tilt = when(col("target") <= 0, -_MAX_ABS_TILT).when(
        col("target") >= max_copies * col("source_size"), _MAX_ABS_TILT
    )
    bounds = (log_ratio / col("shortest"), log_ratio / col("longest"))
    state = sources.select(
        "source",
        "source_size",
        "target",
        coalesce(saturated_tilt, log_ratio / col("typical")).alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = materialize(_newton_step(strata, state, max_copies))
        state = next_state.drop("solved")
        if next_state.filter("NOT solved").isEmpty():
            return state.drop("low", "high")
    raise RuntimeError("the mixing rates did not converge")


def _newton_step(strata: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Run one Newton step for all sources. They are disjoint, so the dual's Hessian is diagonal."""
    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    gradient = col("gradient")
    expected_tokens = rate * col("docs") * col("size")
    derivatives = (
        lookup(strata, state, "source")
        .groupBy(*state.columns)
        .agg(
            (F.sum(expected_tokens) - col("target")).alias("gradient"),
            F.sum(when(rate < max_copies, expected_tokens * col("size"))).alias(
                "hessian"
            ),
        )
    )
    converged = F.abs(gradient) <= greatest(_TOLERANCE * col("target"), lit(0.5))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "hessian")
    # The cap makes the gradient non-smooth. Fall back to bisection if a step leaves the bracket.
    midpoint = signum(low) * sqrt(low * high)
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        midpoint
    )
    # Round to single precision to drop the low-order digits, which depend on summation order.
    tilt = when(converged, tilt).otherwise(next_tilt.cast("float").cast("double"))
    updated = derivatives.withColumns(
        {"tilt": tilt, "low": low, "high": high, "solved": converged}
    )
    return updated.drop("gradient", "hessian")


def _round_classes(strata_with_rates: DataFrame) -> DataFrame:
    """Add `rounded_up`, the number of documents in each stratum whose rate is rounded up.

    Fractional parts carry over from each size to the next smaller one, so rounding errors nearly
    cancel. A few correction passes then reduce the residual by flipping the rounding of the
    best-fitting document. A window partition has one row per distinct size, so it holds fewer than
    sqrt(2 * source_size) rows.
    """
    source_window = Window.partitionBy("source")
    size_desc_window = source_window.orderBy(desc("size"))
    running_total = floor(
        F.sum(expr("docs * (rate - floor(rate))")).over(size_desc_window) + 0.5
    )
    strata = strata_with_rates.withColumn("carried", running_total).withColumn(
        "rounded_up", col("carried") - lag("carried", 1, 0).over(size_desc_window)
    )
    allocated_tokens = F.sum(expr("size * (docs * floor(rate) + rounded_up)")).over(
        source_window
    )
    adjustment = signum("missing").cast("long")
    reduces_error = expr("rate > floor(rate) AND size < 2 * abs(missing)")
    is_feasible = (col("rounded_up") + adjustment).between(0, col("docs"))
    residual = when(
        reduces_error & is_feasible, expr("struct(abs(abs(missing) - size), size)")
    )
    for _ in range(_CORRECTIONS):
        is_best_fit = col("size") == F.min(residual).over(source_window)["size"]
        strata = strata.withColumn(
            "missing", col("target") - allocated_tokens
        ).withColumn(
            "rounded_up", col("rounded_up") + when(is_best_fit, adjustment).otherwise(0)
        )
    return strata.drop("carried", "missing", "tilt")


def _allocate_copies(rows: DataFrame, quotas: DataFrame, cell_rows: int) -> DataFrame:
    """Add `copies`, rounding up each stratum's quota of rows. The join and window share a shuffle.

    To limit skew, the largest strata are salted into cells that split the quota. The number of
    salted strata is bounded, so they can be broadcast; any other stratum holds at most 1/10,000 of
    the rows. Cells have nearly equal quotas, so their rounding thresholds are evenly spaced to keep
    them from all rounding in the same direction.
    """
    join_keys = ["source", "size"]
    largest_first = [desc("docs"), "source", "size"]
    skewed_strata = (
        quotas.filter(col("docs") > cell_rows)
        .orderBy(largest_first)
        .limit(MAX_SALTED_KEYS)
    )
    salt_factor = least(ceil(col("docs") / cell_rows), lit(_MAX_CELLS))
    skewed_strata = broadcast(
        materialize(skewed_strata.select(*join_keys, salt_factor.alias("cells")))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed_strata, join_keys, "left").withColumn("cell", salt)

    num_cells = coalesce("cells", lit(1))
    salted_quotas = add_salt(quotas, explode(sequence(lit(0), num_cells - 1)))
    salted_rows = add_salt(rows, pmod("hash", num_cells)).drop("cells")
    joined = salted_rows.join(salted_quotas.hint("merge"), [*join_keys, "cell"])

    cell_window = Window.partitionBy(*join_keys, "cell").orderBy("hash")
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cell_quota = col("rounded_up") / col("docs") * count("*").over(unbounded_window)
    rounds_up = (
        F.row_number().over(cell_window) <= cell_quota + (col("cell") + 0.5) / num_cells
    )
    return joined.withColumn("copies", floor("rate") + rounds_up.cast("long"))
