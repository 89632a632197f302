"""Mix data sources according to target weights that vary over training.

A source's *schedule* is a piecewise linear function, given as weights at evenly spaced knots from
the start of training (0) to the end (1). Its integral is the source's overall weight, which
determines its target word count. The cumulative integral, scaled to that target, is the source's
cumulative demand for words. Documents follow the same pseudo-random order in every epoch, and each
is assigned the training position at which the demand reaches its midpoint.

Only built-in Spark functions are used. Neither a single source's documents nor the list of
sources has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    forall,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from cartloom.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_to_documents,
    key_columns,
    let,
    store,
    total,
    text_or_empty,
)
from cartloom.operators.split_window import SplitWindow


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, in code point order with nulls last."""
    sources = documents.select(_source_column()).distinct()
    with_null_flag = sources.withColumn("is_null", isnull("source"))
    ranked = _with_running_sums(with_null_flag, ["is_null", "source"], rank=lit(1))
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("rank") - 1) % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and at which training positions each document is sampled.

    ``schedules`` has one row per ``source``, including null, with a ``schedule`` of two or more
    non-negative weights. Sources without a schedule are not sampled. A budget of ``budget_ratio``
    times the corpus word count is allocated by weight. Each source is capped at ``max_epochs``
    times its own word count, and the excess is redistributed. Documents are never split, so a
    source misses its target by at most half the length of its longest document.

    The plan has one row per input row, including duplicates, but omits the text and other columns.
    Documents that are null or have no words are never sampled. Ties are broken by id and text.

    - ``doc_id``, ``source``, and ``id`` and ``version``, the join key for ``build_training_order``
    - ``size``, ``source_size``: the word counts of the document and of its source
    - ``target``: the target word count of its source
    - ``positions``: its training position, from 0 to 1, for each epoch in which it is sampled
    - ``taken``: the number of words it contributes across all epochs
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sizes = store(
        documents.select(
            "doc_id",
            *key_columns(),
            _source_column(),
            word_count.alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    ).withColumns(
        {"queue": _source_join_key(), "turn": xxhash64(lit(seed), *DOCUMENT_KEY)}
    )
    demands = store(_compute_source_demands(sizes, schedules, budget_ratio, max_epochs))

    source_window = SplitWindow(["queue"], ["turn", *DOCUMENT_KEY, "row"])
    cumulative_sizes = source_window.running_sums(
        source_window.slice(sizes), {"reached": col("size")}
    )
    word_count = col("size")
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("reached") - word_count / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (word_count > 0) & (midpoint < col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _time_at_demand_share(midpoint / col("target")),
    )
    return (
        cumulative_sizes.join(demands, "queue")
        .withColumn("positions", positions)
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            "source",
            "size",
            "source_size",
            "target",
            "positions",
        )
        .withColumn("taken", word_count * size("positions"))
    )


def build_training_order(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence in ``plan``, range-sorted by ``position``.

    Adds ``size``, ``epoch`` and ``position``. Once written, reading the files in filename order
    yields the training stream.
    """
    occurrences = plan.select(
        *DOCUMENT_KEY,
        "source",
        "size",
        posexplode("positions").alias("epoch", "position"),
    )
    mixed = join_to_documents(documents, store(occurrences), "inner", once=True)
    return mixed.orderBy("position", "source", "doc_id")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit(":"), _source_column()), lit(""))


def _with_running_sums(
    df: DataFrame, order_by: list[str], **values: Column
) -> DataFrame:
    window = SplitWindow(["everything"], order_by)
    return window.running_sums(
        window.slice(df.withColumn("everything", lit(0))), values
    )


def _compute_source_demands(
    sizes: DataFrame, schedules: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Return each source's schedule, its cumulative integral per knot (``areas``) and ``target``."""
    schedule = coalesce(col("schedule").cast("array<double>"), lit([0.0, 0.0]))
    is_valid = (size(schedule) > 1) & forall(schedule, lambda weight: weight >= 0)
    validation_error = raise_error(
        lit("a schedule needs two or more weights, none null or negative")
    )
    sources = store(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.select(_source_join_key().alias("queue"), "schedule"),
            "queue",
            "left",
        )
        .withColumn("schedule", when(is_valid, schedule).otherwise(validation_error))
        .withColumn("areas", _cumulative_trapezoid(col("schedule")))
        .withColumn("weight", element_at("areas", -1) / (size("areas") - 1))
    )
    weight = col("weight")
    cap = max_epochs * col("source_size")

    # Water-filling: at each rank, compute the words per unit of weight if sources up to that rank are
    # uncapped and the rest are capped. A wrong cutoff can only underestimate, so take the maximum.
    weighted = sources.filter(weight > 0).withColumn("tightness", -cap / weight)
    ranked = _with_running_sums(
        weighted, ["tightness", "queue"], weights=weight, limits=cap
    )
    remaining_budget = budget_ratio * total(sources, "source_size") - (
        total(weighted, cap) - col("limits")
    )
    words_per_weight = (
        ranked.agg(F.max(remaining_budget / col("weights"))).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * words_per_weight)
    )


def _cumulative_trapezoid(schedule: Column) -> Column:
    """Integrate up to each knot with unit spacing, using the trapezoid rule (exact for schedules)."""
    return aggregate(
        sequence(lit(1), size(schedule) - 1),
        array(lit(0.0)).cast("array<double>"),
        lambda areas, knot: array_append(
            areas, areas[knot - 1] + (schedule[knot - 1] + schedule[knot]) / 2
        ),
    )


def _time_at_demand_share(share: Column) -> Column:
    """Return the position where a source's demand reaches ``share`` of its target (0 < share < 1)."""
    schedule = col("schedule")
    areas = col("areas")
    target_area = share * element_at(areas, -1)

    def solve_in_segment(knot: Column) -> Column:
        # Solve start * x + slope * x² / 2 = residual, in a form that also handles a zero slope.
        start = schedule[knot]
        slope = schedule[knot + 1] - schedule[knot]
        residual = target_area - areas[knot]
        end = sqrt(greatest(start * start + 2 * slope * residual, lit(0.0)))
        return (knot + 2 * residual / (start + end)) / (size(schedule) - 1)

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
