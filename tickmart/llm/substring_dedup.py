"""Deduplicate substrings across a corpus using fixed-block anchors.

1. Split each text into non-overlapping blocks of half a window, called anchors. The first
   occurrence of a duplicate substring always contains a complete anchor.
2. Probe the anchors with every rolling block of every text. Anchors and probes are shuffled to
   buckets as four bytes each.
3. Extend each hit left and right. A common line may have millions of anchors and probes, so they
   are not compared pairwise. Each side is extended independently, and those that still match at
   window length are grouped by hash: a bucket plus 80 more bits.
4. Merge consecutive extensions with the same source into a maximal repeat.

The texts are shuffled once into segments of bounded size, and three steps reuse that shuffle.
See ``anchors`` for the per-task logic.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.llm import anchors
from tickmart.llm.texts import text_digest
from tickmart.sources.scratch import stage

WINDOW_WORDS = 20
SEGMENT_BYTES = 8 << 20

# Rows from earlier batches are identified by a null ``others`` column.
_LAST_EXISTING_POSITION_SQL = "max(place) FILTER (WHERE others IS NULL)"
_FIRST_NEW_POSITION_SQL = "min(place) FILTER (WHERE others IS NOT NULL)"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    segment_bytes: int = SEGMENT_BYTES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Remove every run of at least ``window`` words in ``text`` that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier
    if, in the input, it starts in a document with a smaller ``doc_id`` or at a lower offset in the
    same document. All rows are returned, and the remaining words keep their spacing. These columns
    are added or replaced:

    - ``n_words`` and ``n_removed``: the total and removed word counts of the input text.
    - ``repeats``: the words from ``start`` up to ``stop`` match the document at position ``source``
      from offset ``source_start``, which is the first occurrence of each of these windows.
    - ``place``: the position in the corpus. This is the ``doc_id`` or, if any ID is null or
      duplicated, an order-preserving surrogate. Null IDs sort last, and ties are broken by the MD5
      of the text. Among duplicate rows, one is treated as the first occurrence.

    Null text has no words and stays null. Other columns pass through, and empty input produces
    empty output.

    For incremental runs, pass the ``doc_id`` and original ``text`` of previous batches as
    ``earlier``. These rows sort before all of ``docs``, emit only anchors and are not returned.
    Positions then equal IDs only if all earlier IDs are smaller than the new ones.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    findings_schema = StructType.fromDDL(anchors.FINDINGS_SCHEMA)
    packed = _pack_rows(docs.drop(*set(findings_schema.names) - {"text"}))
    if earlier is not None:
        packed = packed.unionByName(
            _pack_rows(earlier).drop("others"), allowMissingColumns=True
        )
    stats = packed.selectExpr(
        f"count(*) = count(DISTINCT place) AND ({_LAST_EXISTING_POSITION_SQL} < {_FIRST_NEW_POSITION_SQL}) IS NOT FALSE AS by_id",
        f"{_FIRST_NEW_POSITION_SQL} AS first_new",
        "sum(octet_length(text) + 64) AS size",
    ).first()
    indexed = packed if stats.by_id else _assign_unique_positions(packed)
    first_new = (
        stats.first_new
        if stats.by_id
        else indexed.selectExpr(_FIRST_NEW_POSITION_SQL).first()[0]
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_segments = max(math.ceil((stats.size or 0) / segment_bytes), parallelism)
    search = anchors.AnchorSearch(window, num_segments, first_new or 0)

    def shuffle_by(column: str, df: DataFrame) -> GroupedData:
        return df.repartition(num_segments, column).groupBy(column)

    segment = F.pmod(F.xxhash64("place"), num_segments).cast("int")
    texts = shuffle_by("segment", indexed.withColumn("segment", segment))

    # Spark decides whether to pass the key from the function's argument count, which includes self.
    probes = texts.applyInArrow(
        lambda key, rows: search.probe(key, rows), anchors.PROBES_SCHEMA
    )
    hits = shuffle_by("bucket", probes).applyInArrow(
        search.find_hits, anchors.HITS_SCHEMA
    )
    extensions = texts.cogroup(shuffle_by("segment", hits)).applyInArrow(
        lambda key, rows, segment_hits: search.extend(key, rows, segment_hits),
        anchors.EXTENSIONS_SCHEMA,
    )
    matches = shuffle_by("bucket", extensions).applyInArrow(
        search.match, anchors.MATCHES_SCHEMA
    )
    deduplicated = texts.cogroup(shuffle_by("segment", matches)).applyInArrow(
        lambda rows, segment_matches: search.cut(rows, segment_matches),
        StructType([indexed.schema["others"], *findings_schema]),
    )
    with_text = F.col("others").withField("text", F.col("text"))
    added_columns = [name for name in findings_schema.names if name != "text"]
    new_docs = deduplicated.filter("others IS NOT NULL")
    return new_docs.withColumn("others", with_text).select("others.*", *added_columns)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text``, ``doc_id`` as ``place`` and the pass-through columns as ``others``."""
    return docs.select(
        F.struct("*").withField("text", F.lit(False)).alias("others"),
        F.col("doc_id").cast("long").alias("place"),
        F.col("text").cast("string"),
    )


def _assign_unique_positions(packed: DataFrame) -> DataFrame:
    """Assign each packed row a unique corpus position in ``place``."""
    sort_keys = (
        F.isnotnull("others"),
        F.asc_nulls_last("place"),
        text_digest(),
        "number",
    )
    # The row number lets range partitioning split large groups of identical rows, avoiding skew.
    numbered = packed.withColumn("number", F.monotonically_increasing_id())
    ordered = numbered.orderBy(*sort_keys).drop("number")
    return stage(ordered.withColumn("place", F.monotonically_increasing_id()))
