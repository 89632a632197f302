import random
import re
from collections import Counter

from cartloom.llm.jobs import quality_rules, read_table
from cartloom.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \n",
        generate_text(rng, 30_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "😀\n", "# "], [6, 2, 1], k=n)) for n in range(120)
    ]
    result_df = apply_quality_rules(make_numbered_documents(spark, texts))
    assert collect_sorted_by_id(result_df, *METRIC_COLUMNS) == list(
        map(brute_force, texts)
    )


def test_only_ascii_whitespace_separates_words(spark):
    texts = [
        f"a{chr(code_point)}b"
        for code_point in (*range(0x21), 0x85, 0xA0, 0x2003, 0x2028, 0x3000)
    ]
    result_df = apply_quality_rules(make_numbered_documents(spark, texts))
    assert collect_sorted_by_id(result_df, *METRIC_COLUMNS) == list(
        map(brute_force, texts)
    )


def test_ngram_hash_collisions_are_not_counted_as_duplicates(spark):
    # This many n-grams produce about ten 32-bit hash collisions.
    words = [f"w{i}" for i in range(300_000)]
    result_df = apply_quality_rules(
        make_numbered_documents(spark, [" ".join(words + words[:9])])
    )
    assert collect_sorted_by_id(result_df, "n_repeat_words") == [18]


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(2)
    words = generate_text(rng, 80).split()
    lines = [generate_text(rng, 9) for _ in range(8)]
    failing_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_phrases": " ".join(words + words[:30]),
        "odd_word_length": " ".join(word * 5 for word in words),
        "many_symbols": " | ".join(words),
        "many_exclamations": "!! ".join(words),
        "mostly_capitals": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\n".join(lines + ["more"] * 20),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    result_df = apply_quality_rules(
        make_numbered_documents(
            spark, ["\n".join(lines), *failing_text_by_rule.values()]
        )
    )
    clean_result, *failing_results = collect_sorted_by_id(
        result_df, "kept", "failed_rules"
    )
    assert clean_result == (True, [])
    for rule_name, (is_kept, failed_rules) in zip(
        failing_text_by_rule, failing_results, strict=True
    ):
        assert not is_kept and rule_name in failed_rules


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", least=0.1, most=0.3)]
    texts = ["# " * n + "w " * (10 - n) for n in range(5)] + [None]
    kept_flags = collect_sorted_by_id(
        apply_quality_rules(make_numbered_documents(spark, texts), rules), "kept"
    )
    assert kept_flags == [False, True, True, True, False, True]


def test_filtering_tokenizes_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        apply_quality_rules(read_table(spark, sample_dir)).filter("kept")
    )
    assert plan.count("Generate") == 1 and not re.search("Exchange|Python", plan)


def test_report_matches_brute_force_and_labels(spark, sample_dir):
    report_df = quality_rules(spark, sample_dir)
    metrics = map(brute_force, read_texts(sample_dir))
    expected = [(*row, row[0] < 20 or 100 * row[4] > 30 * row[0]) for row in metrics]
    assert collect_sorted_by_id(report_df, *METRIC_COLUMNS, "base_failed") == expected
    labels_df = read_table(spark, sample_dir, "labels")
    labeled_df = report_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
