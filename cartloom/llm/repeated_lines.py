"""Remove exact and near-duplicate lines (one edit apart) using a deletion-neighbourhood join.

Two lines are within one edit if and only if they share a *variant*: the string left after deleting
at most one character from each at the same position. A variant of ``length`` characters at
position ``p`` consists of the line's first ``p`` and last ``length - p`` characters. All lines that
share a variant are within one edit of each other, so each is compared only with the earliest,
avoiding an all-pairs comparison.

A line has as many variants as characters, and almost none of them match, so positions are first
pruned by range. Lines that share a variant at any position from ``low`` to ``high`` must be equal
outside that range. A range is split further only if two distinct lines match outside it.

The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    inline,
    least,
    left,
    levenshtein,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from cartloom.llm.frames import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_to_documents,
    key_columns,
    let,
    prefilter_by_key,
    store,
    store_and_cleanup,
    text_or_empty,
)

_NARROWING_STEPS = 2


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_edited_chars: int = 20
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then position. An edit inserts, deletes
    or replaces one character. ``max_edits`` must be 0 or 1 and applies only when both lines have at
    least ``min_edited_chars`` characters; shorter lines must match exactly. Matching runs against
    the input, so an earlier line counts even if it is also removed.

    Blank lines and null texts are preserved. Rows with the same id and text are treated as one
    document and get the same result; other ties on id are broken by a hash of the text. Adds
    ``removed_lines``, the zero-based numbers of the removed lines.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    # Release the line-level intermediate tables to free disk space before the texts are shuffled.
    removals = store_and_cleanup(
        documents.sparkSession,
        lambda: _find_lines_to_remove(documents, max_edits, min_edited_chars),
    )
    with_removals = join_to_documents(documents, removals)
    removed_lines = col("removed_lines")
    return with_removals.withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _drop_lines(removed_lines)
            ),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def _find_lines_to_remove(
    documents: DataFrame, max_edits: int, min_edited_chars: int
) -> DataFrame:
    """Return the line numbers to remove per ``DOCUMENT_KEY``, for affected documents only."""
    lines = documents.select(
        *key_columns(), posexplode(_lines()).alias("number", "line")
    )
    allows_edits = lit(max_edits > 0) & (F.length("line") >= min_edited_chars)
    occurrences = store(
        lines.filter(col("line").rlike(WORD_PATTERN)).select(
            unhex(md5("line")).alias("digest"),
            struct(*DOCUMENT_KEY, "number").alias("place"),
            when(allows_edits, _prefix_suffix_hashes(col("line"))).alias("ends"),
        )
    )
    distinct_lines = store(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("ends").alias("ends"),
        )
    )
    duplicates = distinct_lines.filter("copies > 1").select("digest", "first")
    removals = (
        occurrences.join(duplicates, "digest")
        .filter("place != first")
        .select("place.*")
    )
    if max_edits:
        removals = removals.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(distinct_lines, documents)
            ).select("first.*")
        )

    line_numbers = sort_array(collect_set("number")).alias("removed_lines")
    return removals.groupBy(*DOCUMENT_KEY).agg(line_numbers)


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _drop_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(_lines(), join_remaining_lines)


def _variant_lengths(line: Column) -> Column:
    return array(F.length(line) - 1, F.length(line))


def _prefix_suffix_hashes(line: Column) -> Column:
    """Return alternating prefix and suffix hashes. A single edit leaves at least one side intact.

    Each covers up to half of a variant, rounded so both variant lengths usually give the same size.
    """
    sizes = transform(
        _variant_lengths(line),
        lambda length: when(length < 64, shiftright(length, 1)).otherwise(
            shiftright(length, 4) * 8
        ),
    )

    def hash_prefix_and_suffix(size: Column) -> Column:
        return array(xxhash64(left(line, size)), xxhash64(size, right(line, size)))

    return flatten(transform(array_distinct(sizes), hash_prefix_and_suffix))


def _find_candidate_lines(distinct_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the text of each distinct line that shares a prefix or suffix hash with another."""
    blocking_keys = distinct_lines.select(
        "first", posexplode("ends").alias("index", "key")
    )
    shared_keys = _keep_repeated_keys(blocking_keys)
    edited_half = 1 - col("index") % 2
    candidate_halves = shared_keys.groupBy("first").agg(
        collect_set(edited_half).alias("halves")
    )
    candidate_list = collect_list(struct("first", "halves")).alias("wanted")
    candidates_by_document = store(
        candidate_halves.groupBy("first.id", "first.version").agg(candidate_list)
    )
    candidates_with_text = let(
        _lines(),
        lambda lines: transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", lines[candidate["first"]["number"]]
            ),
        ),
    )
    texts = prefilter_by_key(
        documents.select(*key_columns(), "text"), candidates_by_document
    )
    candidates = texts.join(candidates_by_document, DOCUMENT_KEY).select(
        inline(candidates_with_text)
    )
    # Duplicate document rows produce the same line more than once.
    deduplicated = candidates.dropDuplicates(["first"])
    return store(deduplicated.withColumn("line_id", monotonically_increasing_id()))


def _find_near_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence of each line at edit distance 1 from an earlier line."""
    lines = candidates.select("line_id", "line")
    variants = store(_generate_variants(candidates))
    earliest = (
        variants.groupBy("head", "tail")
        .agg(count("*").alias("n"), min_by("line_id", "first").alias("earlier_id"))
        .filter("n > 1")
    )
    pairs = (
        variants.join(store(earliest), ["head", "tail"])
        .filter("line_id != earlier_id")
        .groupBy("line_id", "earlier_id", "first", "length")
        .agg(F.min("low").alias("position"))
    )
    pairs_with_text = pairs.join(lines, "line_id").join(
        lines.toDF("earlier_id", "earlier"), "earlier_id"
    )
    return pairs_with_text.filter(
        _edit_distance(col("line"), col("earlier")) == 1
    ).select("first")


def _generate_variants(candidates: DataFrame) -> DataFrame:
    """Generate hashed variants of each line, pruning positions where no other line can match."""
    length = col("length")
    middle = shiftright("length", 1)
    in_first_half = col("half") == 0
    ranges = (
        candidates.withColumn("length", explode(_variant_lengths(col("line"))))
        .withColumn("half", explode("halves"))
        .withColumn("low", when(in_first_half, 0).otherwise(middle + 1))
        .withColumn("high", when(in_first_half, middle).otherwise(length))
        .filter("low <= high")
    )
    for steps_left in range(_NARROWING_STEPS + 1, 1, -1):
        key = xxhash64("head", "tail").alias("key")
        subranges = store(
            _split_ranges(ranges, steps_left).select(
                "line_id", "length", "low", "high", key
            )
        )
        ranges = _keep_repeated_keys(subranges).join(candidates, "line_id")
    return _split_ranges(ranges, 1).drop("high")


def _split_ranges(ranges: DataFrame, steps_left: int) -> DataFrame:
    """Split ranges into subranges and hash the prefix and suffix outside each one.

    Subranges are sized to reach single positions after ``steps_left`` splits.
    """
    line = col("line")
    length = col("length")
    high = col("high")
    width = ceil(F.pow(high - col("low") + 1, 1 - 1 / steps_left)).cast("int")

    def build_subrange(low: Column) -> Column:
        last = least(low + width - 1, high)
        return struct(
            low.alias("low"),
            last.alias("high"),
            xxhash64(length, left(line, low)).alias("head"),
            xxhash64(right(line, length - last)).alias("tail"),
        )

    subranges = transform(sequence("low", high, width), build_subrange)
    return ranges.select("line_id", "first", "length", inline(subranges))


def _keep_repeated_keys(df: DataFrame) -> DataFrame:
    """Return rows with a duplicate ``key``, filtering out most others before the join's shuffle."""
    duplicate_keys = store(df.groupBy("key").count().filter("count > 1").select("key"))
    # Use an inner join because Spark would push a semi join below the prefilter.
    return prefilter_by_key(df, duplicate_keys, ["key"]).join(duplicate_keys, "key")


def _edit_distance(line: Column, other: Column) -> Column:
    """Return the edit distance of two lines, or null if their variant's prefix or suffix differs.

    Excluding the common prefix and suffix keeps the comparison linear in the line length.
    """
    prefix_len = col("position")
    suffix_len = col("length") - col("position")
    edit_regions = [
        substring(s, prefix_len + 1, F.length(s) - prefix_len - suffix_len)
        for s in (line, other)
    ]
    same_prefix = left(line, prefix_len) == left(other, prefix_len)
    same_suffix = right(line, suffix_len) == right(other, suffix_len)
    return when(same_prefix & same_suffix, levenshtein(*edit_regions))
