import random
import re
from os.path import commonprefix
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartloom.llm.jobs import line_dedup
from cartloom.llm.repeated_lines import remove_repeated_lines
from cartloom.runtime.scratch import new_scratch_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import get_shared_data_path, stored_plans


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    n = len(commonprefix([a, b]))
    return a[n + 1 :] in (b[n:], b[n + 1 :]) or a[n:] == b[n + 1 :]


def deduplicate_lines_brute_force(
    texts: list[str | None], min_chars: float = 20
) -> list[str | None]:
    seen = set()

    def is_new(line: str) -> bool:
        candidates = (
            other for other in seen if min(len(other), len(line)) >= min_chars
        )
        is_duplicate = line in seen or any(
            within_one_edit(line, other) for other in candidates
        )
        seen.add(line)
        return not is_duplicate

    return [
        text
        and "\n".join(
            line for line in text.split("\n") if not split_words(line) or is_new(line)
        )
        for text in texts
    ]


def test_detects_each_edit_type_at_every_position(spark, like_a_cluster):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for length in (19, 20, 21, 63, 64, 65, 80):
        for position in range(length + 1):
            for n_deleted, inserted in [(1, ""), (0, "😀"), (1, "#"), (2, "##")]:
                line = generate_text(rng, 40)[:length]
                texts.append(
                    f"{line}\n{line[:position]}{inserted}{line[position + n_deleted :]}"
                )
    assert collect_sorted_by_id(
        remove_repeated_lines(make_numbered_documents(spark, texts)), "text"
    ) == deduplicate_lines_brute_force(texts)


@pytest.mark.parametrize("max_edits", [0, 1])
def test_matches_brute_force_with_many_near_duplicate_lines(spark, max_edits):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aé \n", weights=[5, 5, 1, 1], k=90)) for _ in range(60)
    ]
    result_df = remove_repeated_lines(
        make_numbered_documents(spark, texts), max_edits, min_edited_chars=1
    )
    assert collect_sorted_by_id(result_df, "text") == deduplicate_lines_brute_force(
        texts, 1 if max_edits else float("inf")
    )


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = generate_text(random.Random(3), 40_000)
    short_line = generate_text(random.Random(4), 9)
    edited_line = long_line[:100_000] + long_line[100_001:]
    rows = [
        (None, f"{short_line}\nend"),
        (7, long_line),
        (7, long_line),
        (9, f"{edited_line}\n\n{short_line}"),
    ]
    result_rows = (
        remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed_lines) for row in result_rows] == [
        ("end", [0]),
        (long_line, []),
        (long_line, []),
        (f"\n{short_line}", [0]),
    ]


def test_only_removed_line_numbers_remain_in_scratch_storage(spark):
    line = generate_text(random.Random(5), 9)
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    existing_tables = set(scratch_dir.iterdir())
    result_df = remove_repeated_lines(
        make_numbered_documents(spark, [line, f"{line}\nend", f"start\n{line}!"])
    )
    new_tables = set(scratch_dir.iterdir()) - existing_tables
    assert [pq.ParquetDataset(path).schema.names for path in new_tables] == [
        ["id", "version", "removed_lines"]
    ]
    assert collect_sorted_by_id(result_df, "text", "removed_lines") == [
        (line, []),
        ("end", [0]),
        ("start", [1]),
    ]


def test_singleton_keys_are_filtered_before_join(spark, like_a_cluster):
    rng = random.Random(6)
    lines = [generate_text(rng, 9) for _ in range(50)]
    with stored_plans() as plans:
        result_df = remove_repeated_lines(
            make_numbered_documents(spark, [*lines, f"{lines[0]}!"])
        )
    left_subplans = re.findall(
        r"SortMergeJoin \[key#.*?FileScan", "".join(plans), re.DOTALL
    )
    assert left_subplans and all(
        "BroadcastHashJoin [word" in subplan for subplan in left_subplans
    )
    assert collect_sorted_by_id(result_df, "text") == [*lines, ""]


def test_report_matches_brute_force(spark):
    data_dir = get_shared_data_path("sf0.001")
    assert collect_sorted_by_id(
        line_dedup(spark, data_dir), "text"
    ) == deduplicate_lines_brute_force(read_texts(data_dir))
