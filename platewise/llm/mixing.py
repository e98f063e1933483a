"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Among all sampling rates that meet each source's target word count, the mix uses those with the smallest KL
divergence from sampling every document once. They have the form ``min(max_copies, exp(tilt * size))``, where
each source's tilt minimises a convex dual whose gradient is the word count in excess of the target. Each Newton
step aggregates that gradient and its derivative across the cluster. Targets and tilts stay in a DataFrame, so
the source column can have high cardinality, such as one source per host.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    sign,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewise.llm.frames import broadcast_if_small, packed, unpack_row, word_count
from platewise.operators.keyed import join_skewed
from platewise.operators.sequences import (
    RunningSum,
    with_position,
    with_running_measures,
)
from platewise.session import materialize, stored

MAX_NEWTON_STEPS = 100

Source = str | None
Weights = Mapping[Source, float] | Callable[[Column], Column]

# Rates are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_TIERS_PER_DOUBLING = 16
_DOCUMENT_KEYS = ["doc_id", "source", "text_hash"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    by_length: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies`` per row.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function of a column holding each
    source's zero-based index in code point order, nulls last. The total target is ``budget`` times the corpus word
    count. Each source is capped at ``max_copies`` times its own word count, and the excess is redistributed by
    weight. ``copies`` is the rate rounded down or up, with short documents offsetting the rounding error of long
    ones. Results are deterministic.

    Exponential tilting drops or repeats long documents before short ones. If ``by_length`` is false, entropy is
    measured per word instead of per document, so all documents in a source get the same rate.

    A null source is treated as a regular source. Null or empty text has size 0 and is kept once unless its source
    has zero weight. Rows with the same id, source and text get the same number of copies, which can increase the
    deviation from the target. Ids may be null. Other columns are ignored, and empty input returns an empty plan.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, by_length)
    return _repeat_rows(plan, "rows").drop("rows", "text_hash")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    by_length: bool = True,
) -> DataFrame:
    """Return each row, with all its columns, repeated according to the ``copies`` computed by ``plan_mix``."""
    plan = _build_mix_plan(docs, weights, budget, max_copies, by_length)
    copy_overrides = materialize(
        plan.filter("copies != 1").select(
            struct(*_DOCUMENT_KEYS).alias("identity"), "copies"
        )
    )
    keyed_rows = packed(
        docs,
        struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias(
            "identity"
        ),
    )
    rows_with_copies = keyed_rows.join(
        broadcast_if_small(copy_overrides), "identity", "left"
    ).fillna(1, "copies")
    return unpack_row(_repeat_rows(rows_with_copies, "copies"))


def allocate_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column to a ``stored`` DataFrame with ``number``, ``weight`` and ``ceiling`` columns.

    ``total`` is split by weight, and any excess over a ceiling is redistributed until no source exceeds its own
    (water-filling). Capping sources in ascending order of ceiling per weight raises the others' allocation only
    while a cap is binding. The final allocation per unit weight is therefore the maximum over that order, which
    can be computed from running sums.
    """
    is_valid = (col("weight") >= 0) & (col("weight") < math.inf)
    if not sources.filter(~is_valid | isnull("weight")).isEmpty():
        raise ValueError("Weights must be finite and not negative.")
    weighted = sources.filter("weight > 0").withColumn("all", lit(0))
    capacity_order = [(-col("ceiling") / col("weight")).alias("fullness"), "number"]
    running_sums = {
        "open_weight": RunningSum(col("weight")),
        "open_room": RunningSum(col("ceiling")),
    }
    remaining = float(total) - (
        weighted.agg(F.sum("ceiling")).scalar() - col("open_room")
    )
    candidates = with_running_measures(
        weighted, "all", capacity_order, **running_sums
    ).select(remaining.alias("left"), "open_weight")
    uncapped_total, uncapped_weight = candidates.orderBy(
        desc(col("left") / col("open_weight")), "left"
    ).first() or (0.0, 1.0)
    return sources.withColumn(
        "target", least("ceiling", uncapped_total * col("weight") / uncapped_weight)
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, by_length: bool
) -> DataFrame:
    doc_sizes = stored(
        docs.groupBy(
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
        ).agg(count("*").alias("rows"))
    )
    feature = col("size") if by_length else sign("size")
    tilted_rate = least(exp(col("tilt") * feature), lit(float(max_copies)))
    sources = _solve_tilts(
        _compute_source_targets(doc_sizes, weights, budget, max_copies),
        doc_sizes,
        tilted_rate,
        feature,
        max_copies,
    )
    rate = (
        when(col("size") == 0, sign("weight"))
        .when(col("target") == 0, 0.0)
        .when(col("target") >= col("ceiling"), float(max_copies))
        .otherwise(tilted_rate)
    )
    plan = _round_rates_to_copies(
        join_skewed(doc_sizes, sources, "source").withColumn("rate", rate)
    )
    return plan.select(
        *_DOCUMENT_KEYS, "rows", "size", "source_size", "target", "rate", "copies"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    source_sizes = stored(
        doc_sizes.groupBy("source").agg(
            F.sum(col("size") * col("rows")).alias("source_size")
        )
    )
    order = [isnull("source").alias("is_last"), "source"]
    sources = with_position(
        source_sizes.withColumn("all", lit(0)), "all", order, "number"
    ).drop("all")
    if callable(weights):
        sources = sources.withColumn(
            "weight", weights(col("number") - 1).cast("double")
        )
    else:
        weights_json = lit(
            json.dumps(
                [
                    {"source": source, "weight": weight}
                    for source, weight in weights.items()
                ]
            )
        )
        weight_rows = inline(
            from_json(weights_json, "array<struct<source: string, weight: double>>")
        )
        sources = join_skewed(
            sources,
            doc_sizes.sparkSession.range(1).select(weight_rows),
            "source",
            "left",
        ).fillna(0, "weight")
    (total_words,) = source_sizes.agg(F.sum("source_size")).first()
    return allocate_targets(
        stored(sources.withColumn("ceiling", max_copies * col("source_size"))),
        budget * (total_words or 0),
    )


def _solve_tilts(
    sources: DataFrame,
    doc_sizes: DataFrame,
    rate: Column,
    feature: Column,
    max_copies: int,
) -> DataFrame:
    """Add the ``tilt`` that meets each source's target. Iterates on a histogram, as equal sizes get equal rates."""
    histogram = stored(
        doc_sizes.groupBy("source", "size").agg(
            (F.sum("rows") * col("size")).alias("words")
        )
    )
    expected_words = rate * col("words")
    uncapped_words = when(rate < max_copies, expected_words).otherwise(0.0)
    aggregations = [
        F.sum(expected_words - uncapped_words).alias("capped"),
        F.sum(uncapped_words).alias("free"),
        F.sum(uncapped_words * feature).alias("slope"),
    ]
    initial_state = {"tilt": lit(0.0), "low": lit(-math.inf), "high": lit(math.inf)}
    duals = sources.withColumns(
        initial_state | {"solved": F.expr("target = 0 OR target >= ceiling")}
    )
    for _ in range(MAX_NEWTON_STEPS):
        unsolved = duals.filter("NOT solved").select("source", "number", "tilt")
        if unsolved.isEmpty():
            return duals.select(*sources.columns, "tilt")
        source_stats = (
            join_skewed(histogram, unsolved, "source")
            .groupBy("number")
            .agg(*aggregations)
        )
        duals = stored(
            _newton_step(duals.join(source_stats, "number", "left")).select(
                *duals.columns
            )
        )
    raise ArithmeticError("The rates of some sources did not converge.")


def _newton_step(duals: DataFrame) -> DataFrame:
    """Update each tilt from the expected ``capped`` and uncapped (``free``) word counts and the latter's ``slope``.

    The step is taken in log space, where the function is nearly linear. It falls back to bisection if it leaves
    the interval from ``low`` to ``high`` that brackets the root.
    """
    converged = "nvl(abs(capped + free - target) <= 1e-7 * target, true)"
    bracket = {
        "low": "if(capped + free < target, tilt, low)",
        "high": "if(capped + free < target, high, tilt)",
    }
    newton_tilt = "tilt + if(free > 0 AND target > capped, ln((target - capped) / free) * free / slope, 0)"
    # Round off the last digits to mask floating-point differences caused by the order partial sums are merged in.
    next_tilt = "double(format_string('%.9e', if(low < newton AND newton < high, newton, (low + high) / 2)))"
    updates = {
        name: F.expr(expr)
        for name, expr in {
            "solved": converged,
            "newton": newton_tilt,
            **bracket,
        }.items()
    }
    return duals.withColumns(updates).withColumn(
        "tilt", F.expr(f"if(solved, tilt, {next_tilt})")
    )


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Add ``copies`` by rounding each rate down or up to bring each source's word count closest to its target.

    A source's documents are stratified by length and rate, and each stratum's round-up quota is filled in hash order.
    """
    words = col("size") * col("rows")
    base_copies = floor("rate")
    tier = floor(_TIERS_PER_DOUBLING * log2(words))
    is_fractional = col("rate") > base_copies
    stratified = doc_rates.withColumns(
        {
            "words": words,
            "whole": base_copies,
            "tier": tier,
            "is_open": is_fractional,
            "stratum": xxhash64("number", tier, base_copies, is_fractional),
            "lot": xxhash64(*_DOCUMENT_KEYS),
        }
    )
    quotas = broadcast_if_small(
        materialize(_allocate_quotas(_build_strata(stratified)))
    )
    ranked = join_skewed(
        with_position(stratified, "stratum", ["lot"]), quotas, "stratum", "left"
    )
    copies = when(col("position") <= col("quota"), col("whole") + 1).otherwise(
        col("whole")
    )
    return ranked.withColumn("copies", copies.cast("int"))


def _build_strata(stratified: DataFrame) -> DataFrame:
    """Return each source's word deficit (``owed``) after flooring all rates, and the ``strata`` that can round up.

    Tiers are logarithmic, so even a large source has only hundreds of strata. They are sorted by length, descending.
    """
    scaled_fraction = F.round((col("rate") - col("whole")) * _FIXED_POINT_SCALE).cast(
        "long"
    )
    expected_words = (
        F.sum(scaled_fraction) / _FIXED_POINT_SCALE * F.sum("words") / count("*")
    )
    stratum = when(col("is_open"), struct("tier", "stratum", "members", "words", "due"))
    return (
        stratified.groupBy("number", "target", "stratum", "tier", "whole", "is_open")
        .agg(
            count("*").alias("members"),
            expected_words.alias("due"),
            F.sum("words").alias("words"),
        )
        .groupBy("number", "target")
        .agg(
            (col("target") - F.sum(col("whole") * col("words"))).alias("owed"),
            sort_array(collect_list(stratum), asc=False).alias("strata"),
        )
    )


def _allocate_quotas(sources: DataFrame) -> DataFrame:
    """Return each ``stratum`` with its ``quota``, the number of members to round up.

    A stratum gets its expected word count (``due``) plus the rounding error carried over from strata of longer
    documents. This is adjusted only to keep the remaining deficit between zero and the capacity (``room``) of
    the remaining strata.
    """

    def sum_field(field: str) -> Column:
        return aggregate(col("strata")[field], lit(0.0), lambda acc, x: acc + x)

    def make_state(
        deficit: Column, expected: Column, capacity: Column, quotas: Column
    ) -> Column:
        return struct(
            deficit.alias("owed"),
            expected.alias("due"),
            capacity.alias("room"),
            quotas.alias("quotas"),
        )

    def allocate_stratum(state: Column, stratum: Column) -> Column:
        deficit = state["owed"]
        avg_length = stratum["words"] / stratum["members"]
        expected = state["due"] - stratum["due"]
        capacity = state["room"] - stratum["words"]
        min_quota = ceil((deficit - capacity) / avg_length)
        max_quota = floor(deficit / avg_length)
        ideal_quota = F.round((deficit - expected) / avg_length)
        fallback_quota = F.round((deficit - capacity / 2) / avg_length)
        desired_quota = when(
            min_quota <= max_quota, _clamp(ideal_quota, min_quota, max_quota)
        ).otherwise(fallback_quota)
        quota = _clamp(desired_quota, lit(0), stratum["members"]).cast("long")
        return make_state(
            deficit - quota * avg_length,
            expected,
            capacity,
            array_append(state["quotas"], quota),
        )

    initial_state = make_state(
        col("owed"), sum_field("due"), sum_field("words"), array().cast("array<long>")
    )
    quotas = aggregate("strata", initial_state, allocate_stratum)["quotas"]
    return sources.select(
        inline(arrays_zip("strata.stratum", quotas)).alias("stratum", "quota")
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(
        "copy", explode(array_repeat(lit(0), col(count_col).cast("int")))
    ).drop("copy")
