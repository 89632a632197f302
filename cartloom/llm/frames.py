"""Shared DataFrame helpers for keying documents, materializing steps and joining results back."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.llm.tokens import iter_chunks
from cartloom.runtime.scratch import materialize, materialize_step
from cartloom.runtime.session import default_settings

# Unlike Python, Spark regexes treat only the space and U+0009 to U+000D as whitespace.
WORD_PATTERN = r"\S+"

# Non-null key columns that identify a document in narrow intermediate tables.
DOCUMENT_KEY = ["id", "version"]

_MAX_ID = 2**63 - 1
_BITMAP_WORDS = 1 << 20
_STEP_SPARK_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each text batch are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so the text can be decoded safely."""
    return make_valid_utf8(text_or_empty(column))


def key_columns(names: Iterable[str] = DOCUMENT_KEY) -> list[Column]:
    """Return the document id and a text hash that distinguishes rows with the same id."""
    key_exprs = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)), xxhash64(
        text_or_empty()
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, names, strict=True)]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case as Spark does."""
    excluded_names = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [col(f"`{name}`") for name in escaped_names]


def join_to_documents(
    documents: DataFrame, results: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join the columns of ``results`` onto ``documents`` by ``DOCUMENT_KEY``.

    If ``once`` is set, documents are first deduplicated deterministically by id and text.
    """
    join_keys = [_unique_column_name(name, documents) for name in DOCUMENT_KEY]
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_df = documents.select(
        *columns_except(documents, result_columns), *key_columns(join_keys)
    )
    if once:
        rank_column = _unique_column_name("rank", documents)
        tiebreaker = to_json(struct(*columns_except(keyed_df, ["text"])))
        ranked_df = keyed_df.withColumn(
            rank_column,
            row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker)),
        )
        keyed_df = ranked_df.where(col(rank_column) == 1).drop(rank_column)
    renamed_results = results.withColumnsRenamed(
        dict(zip(DOCUMENT_KEY, join_keys, strict=True))
    )
    return keyed_df.join(renamed_results, join_keys, how).drop(*join_keys)


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, join_keys: Iterable[str] = DOCUMENT_KEY
) -> DataFrame:
    """Keep the rows whose ``join_keys`` may be in ``keys_df``, without shuffling ``df``.

    This prunes most rows ahead of an exact join. It broadcasts a fixed-size bitmap, which has no
    false negatives but gives more false positives as it fills up.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap), "word")
    return joined_df.where(col("bits").bitwiseAND(bit_mask) != 0).select(df.columns)


def with_struct_fields(
    df: DataFrame, struct_column: Column, names: Iterable[str]
) -> DataFrame:
    """Add the fields of ``struct_column`` as columns, evaluating the struct only once.

    With a plain projection, predicate pushdown would copy the whole expression into every filter
    on one of its fields.
    """
    return df.select(*columns_except(df, names), inline(array(struct_column)))


def with_arrow_columns(
    df: DataFrame, func: Callable, ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to ``inputs`` as Arrow arrays.

    The first input must be text. Its length is used to split each batch into bounded-size chunks.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        output_chunks = [pa.array([], pa.struct(fields))]
        for chunk in iter_chunks(columns[0]):
            results = zip(
                func(*(column[chunk] for column in columns)), fields, strict=True
            )
            arrays = [pa.array(values, field.type) for values, field in results]
            output_chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(output_chunks)

    return with_struct_fields(
        df, arrow_udf(apply_in_chunks, schema)(*inputs), schema.names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and clean up its shuffle files."""
    with default_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df)


def store_and_cleanup(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` like ``store``, then delete its intermediate tables."""
    with default_settings(spark, _STEP_SPARK_CONF):
        return materialize_step(spark, step)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _unique_column_name(base_name: str, df: DataFrame) -> str:
    name = f"_{base_name}"
    return _unique_column_name(name, df) if name in map(str.lower, df.columns) else name
