import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from cartloom.llm.jobs import CURRICULUM, source_mix
from cartloom.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_texts, split_words

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["a", "B", "", None, "é", "￮", "😀"]
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(sources)) for i in range(600)]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(700, None, "mute")]
        + rows[:5]
    )
    corpus_df = documents(spark, rows)
    schedules_df = assign_schedules_round_robin(corpus_df, CURRICULUM)
    plan, repartitioned_plan = (
        plan_mix(corpus_df.repartition(n), schedules_df).collect() for n in (2, 7)
    )
    assert len(plan) == len(rows) and sorted(map(repr, plan)) == sorted(
        map(repr, repartitioned_plan)
    )
    assert_meets_targets(plan)


def test_training_order_follows_schedules(spark):
    rows = [(i, "w", ["fading", "late", "unlisted"][i % 3]) for i in range(1200)]
    schedules = [("fading", [2.0, 0.0]), ("late", [0.0, 0.0, 4.0])]
    corpus_df = documents(spark, rows)
    plan_df = plan_mix(
        corpus_df, spark.createDataFrame(schedules, SCHEDULE_SCHEMA), budget_ratio=1.0
    )
    ordered_rows = build_training_order(corpus_df, plan_df).collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quarter_counts = Counter(
        (row.source, int(4 * row.position)) for row in ordered_rows
    )
    expected = {("fading", q): 600 * (7 - 2 * q) / 16 for q in range(4)}
    assert quarter_counts == pytest.approx(
        expected | {("late", 2): 150, ("late", 3): 450}, abs=1
    )
    assert [row.epoch for row in ordered_rows if row.source == "late"] == [0] * 400 + [
        1
    ] * 200


def test_rejects_negative_weights(spark):
    schedules_df = spark.createDataFrame([("a", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="none null or negative"):
        plan_mix(documents(spark, [(1, "w", "a")]), schedules_df)


def test_report_meets_targets(spark, sample_dir):
    report = sorted(source_mix(spark, sample_dir).collect())
    assert [row.size for row in report] == [
        len(split_words(text)) for text in read_texts(sample_dir)
    ]
    assert_meets_targets(report)
