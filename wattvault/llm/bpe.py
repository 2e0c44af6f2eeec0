"""Byte-level BPE over overlapping chunks, to parallelise long texts across tasks.

1. Split each text into chunks, each of which overlaps the next.
2. Pre-tokenize each chunk independently, even if it starts in the middle of a pre-token.
3. Align adjacent chunks at the first boundary both find in their overlap. The split pattern has no
   lookbehind, so from that boundary on the later chunk splits exactly as the full text would.
4. Encode the segments between aligned boundaries and concatenate their token ids in order.

If two chunks share no boundary (e.g. a pre-token is longer than the overlap), later chunks cannot
be verified, so the rest of the text is encoded as one chunk. The ids always match those from
encoding the full text. Single-chunk texts need no alignment and are encoded without a shuffle.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    flatten,
    inline_outer,
    lag,
    lead,
    length,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from wattvault.functions.columns import quoted
from wattvault.llm.batches import (
    to_list_array,
    limit_arrow_batch_size,
    flat_map_distinct,
    list_sizes,
    broadcast_arrays,
)
from wattvault.llm.pretokens import make_pattern_selector
from wattvault.llm.text import (
    content_hash,
    chunked_substring,
    let,
    null_to_empty,
    chunk_text,
)
from wattvault.llm.vocabulary import Merges, PieceCache, Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns with the token ``ids``.

    Null or empty text produces no ids, and special tokens are neither added nor recognised. The
    ``keep`` columns may contain nulls or duplicates, but must not be maps or be named ``ids``.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    limit_arrow_batch_size(docs.sparkSession)
    encode_chunk = _make_chunk_encoder(docs.sparkSession, vocabulary)
    texts = docs.select(
        struct(*map(quoted, keep)).alias("kept"), null_to_empty("text").alias("text")
    )
    is_long = length("text") > chunk_chars

    chunks = _split_into_chunks(texts.where(is_long), chunk_chars, overlap_chars)
    aligned = _align_chunk_boundaries(
        chunks, vocabulary.pattern, chunk_chars, overlap_chars
    )
    long_docs = (
        aligned.select(
            "document", "copies", "offset", encode_chunk("text", "stop").alias("ids")
        )
        .groupBy("document", "copies")
        .agg(flatten(_collect_by_offset("ids")).alias("ids"))
        .select("document.kept", "ids", explode(sequence(lit(1), "copies")))
    )
    short_docs = texts.where(~is_long).select(
        "kept", encode_chunk("text", length("text")).alias("ids")
    )
    return short_docs.union(long_docs.select("kept", "ids")).select("kept.*", "ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated token bytes of each row's ``ids``.

    The bytes are not decoded as UTF-8, because a text fragment may end mid-character. Null ``ids``
    produce empty bytes, and an out-of-vocabulary id raises an error.
    """
    spark = encoded.sparkSession
    limit_arrow_batch_size(spark)
    tokens = spark.sparkContext.broadcast(pa.array(vocabulary.tokens, pa.binary()))

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        token_bytes = to_list_array(
            tokens.value.take(pc.list_flatten(ids)), list_sizes(ids)
        )
        return pc.binary_join(token_bytes, b"")

    return encoded.withColumn("decoded", decode_ids("ids"))


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks and distribute them across partitions.

    Duplicate rows within a partition collapse into one ``document``, counted in ``copies``.
    """

    def build_chunks(segments: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            text = chunked_substring(
                segments, offset, offset + chunk_chars + overlap_chars
            )
            return struct(offset.alias("offset"), text.alias("text"))

        return transform(
            sequence(lit(0), length("text") - 1, lit(chunk_chars)), build_chunk
        )

    document_key = struct("kept", content_hash("text"), spark_partition_id())
    return (
        texts.select(
            document_key.alias("document"),
            let(chunk_text("text"), build_chunks).alias("chunks"),
        )
        .select("document", inline_outer("chunks"))
        .groupBy("document", "offset", "text")
        .agg(count("*").alias("copies"))
    )


def _align_chunk_boundaries(
    chunks: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Trim each chunk's ``text`` to start at a verified boundary and set ``stop`` to the next."""
    select_patterns = make_pattern_selector(pattern)

    @arrow_udf("array<int>")
    def find_boundaries(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        boundaries = []
        for text, offset, splitter in zip(
            texts.to_pylist(), offsets.to_pylist(), select_patterns(texts)
        ):
            # Drop the last two pre-tokens, which may be affected by truncation at the chunk's end.
            ends = [match.end() for match in splitter.finditer(text, concurrent=False)][
                :-2
            ]
            head = bisect_left(ends, overlap_chars)
            tail = bisect_left(ends, chunk_chars)
            overlap_ends = ends[:head] + ends[tail:]
            boundaries.append([offset + end for end in overlap_ends])
        return pa.array(boundaries, pa.list_(pa.int32()))

    window = Window.partitionBy("document").orderBy("offset")
    shared_boundary = array_min(
        array_intersect("boundaries", lag("boundaries").over(window))
    )
    is_verified = every(col("start").isNotNull()).over(window)
    chunks_with_start = (
        chunks.withColumn("boundaries", find_boundaries("text", "offset"))
        .withColumn("start", when(col("offset") == 0, 0).otherwise(shared_boundary))
        .withColumn("start", when(is_verified, col("start")))
    )
    # A chunk with no verified start is appended to the last chunk that has one, minus the overlap.
    skip_chars = coalesce(col("start") - col("offset"), lit(overlap_chars))
    trimmed = chunks_with_start.select(
        "document",
        "copies",
        "offset",
        substr("text", skip_chars + 1).alias("text"),
        F.max("start").over(window).alias("stitch"),
        (lead("start").over(window) - col("start")).alias("stop"),
    )
    return (
        trimmed.repartition("document", "stitch")
        .groupBy("document", "copies", "stitch")
        .agg(
            concat_ws("", _collect_by_offset("text")).alias("text"),
            F.max("stop").alias("stop"),
        )
        .withColumn("stop", coalesce("stop", length("text")))
        .withColumnRenamed("stitch", "offset")
    )


def _make_chunk_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[..., Column]:
    """Build a UDF that encodes a text's pre-tokens up to a given boundary."""
    get_merges = broadcast_arrays(spark, Merges.of(vocabulary))
    select_patterns = make_pattern_selector(vocabulary.pattern)
    cache = PieceCache()

    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array, stops: pa.Array) -> pa.Array:
        pieces = []
        for text, stop, splitter in zip(
            texts.to_pylist(), stops.to_pylist(), select_patterns(texts)
        ):
            pretokens = splitter.findall(text, concurrent=False)
            del pretokens[len(pretokens) - len(splitter.findall(text, stop)) :]
            pieces.append(pa.array([pretokens], pa.list_(pa.string())))
        return flat_map_distinct(
            pa.concat_arrays(pieces), partial(cache.encode, merges=get_merges())
        )

    return encode_pieces


def _collect_by_offset(col_name: str) -> Column:
    """Collect a column's values across a document's chunks, ordered by ``offset``."""
    return sort_array(collect_list(struct("offset", col_name)))[col_name]
