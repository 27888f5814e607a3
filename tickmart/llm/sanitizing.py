"""Information-theoretic sanitization (Sánchez and Batet, "C-sanitized", JASIST 2016).

Masking an address is not enough if it can be inferred from other words in the text. An entity c has
information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c | t) / p(c).
Probabilities are relative document frequencies over the whole corpus. A term that exceeds the
disclosure threshold is generalized to its prefix, or removed if the prefix also exceeds it.

Term counts are pre-aggregated within each task. Only texts that mention an entity are shuffled or
written to scratch space.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.arrays import count_pairs
from tickmart.llm.personal_data import (
    ARROW_SPANS_TYPE,
    SPANS_SCHEMA,
    normalize_entity,
    find_pii_spans,
)
from tickmart.llm.texts import chunks, tokenize, text_or_empty
from tickmart.operators.rows import (
    semi_join,
    null_safe_join,
    with_column_evaluated_once,
)
from tickmart.sources.scratch import stage, staging

_STEM_LENGTH = 3
_WORD_PATTERN = re.compile("[0-9a-z\x80-\U0010ffff]+")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COUNT_CHUNK_BYTES = 8 << 20
_CONTENT_CHUNK_BYTES = 1 << 18
_CONTENTS_SCHEMA = """row long, entities array<string>, terms array<string>, bared array<string>,
    echoes array<struct<entity: string, term: string>>"""
_MENTION_TERM_TYPE = pa.struct({"entity": pa.string(), "term": pa.string()})

Batches = Iterable[pa.RecordBatch]


def sanitize(
    docs: DataFrame, max_disclosure: float = 0.8, min_support: int = 2
) -> DataFrame:
    """Return ``doc_id``, the sanitized ``text`` and the changed ``spans`` of the original text.

    PII mentions come first in ``spans`` and are replaced with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or
    ``[PHONE]``. They are followed by ``generalized`` and ``removed`` spans, sorted by kind and
    start. A term co-occurs with an entity if it appears anywhere in a document that mentions the
    entity. If it co-occurs in at least ``min_support`` documents and discloses more than
    ``max_disclosure`` of the entity's information content, it is sanitized in every document that
    mentions the entity. Below that support, any rare co-occurring word would appear to disclose the
    entity, so only terms from the mention itself, such as the name in an address, are checked.

    Returns one row per input row, regardless of ID. Null text is treated as empty, and text without
    a mention is unchanged. Duplicate rows are counted separately, as they would be in training. An
    entity that appears in every document has no information to disclose. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    scanned = with_column_evaluated_once(texts, "spans", find_pii_spans(F.col("text")))
    is_risky = partial(_exceeds_max_disclosure, texts.count(), max_disclosure)
    with staging() as materialize:
        pii_docs = materialize(
            scanned.filter("size(spans) > 0").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        contents = materialize(pii_docs.mapInArrow(_contents, _CONTENTS_SCHEMA))
        mentions = contents.select("row", F.size("terms").alias("size"), _entity_ids())
        entity_stats = materialize(_aggregate_entity_stats(mentions))
        doc_freqs = materialize(_document_frequencies(texts, contents, min_support))
        entities = materialize(
            _find_recurring_entities(mentions, entity_stats, min_support)
        )
        risky_terms = _find_risky_terms(
            contents, entities, doc_freqs, is_risky, min_support, materialize
        )
        risky_mention_terms = _find_risky_mention_terms(
            contents, entity_stats, doc_freqs, is_risky, min_support
        )
        by_row = risky_terms.union(risky_mention_terms).groupBy("row")
        annotated = pii_docs.join(
            by_row.agg(F.collect_set("term").alias("risky")), "row", "left"
        )
        sanitized = stage(
            annotated.mapInArrow(
                _sanitize_batches, f"doc_id long, text string, spans {SPANS_SCHEMA}"
            )
        )
    return scanned.filter("size(spans) = 0").unionByName(sanitized)


def _entity_ids() -> Column:
    return F.explode(F.transform("entities", lambda entity: F.xxhash64(entity))).alias(
        "entity"
    )


def _aggregate_entity_stats(mentions: DataFrame) -> DataFrame:
    """Compute each entity's document count, document set digest and ``largest`` document."""
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in range(2)))
    return mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        digest.alias("rows"),
        F.max(F.struct("size", "row"))["row"].alias("largest"),
    )


def _find_recurring_entities(
    mentions: DataFrame, entity_stats: DataFrame, min_support: int
) -> DataFrame:
    """Return each ``row`` and the stats of entities in at least ``min_support`` documents.

    Entities with identical document sets are disclosed by the same terms, so only one
    representative is kept. A repeated address list thus yields no more pairs than a single address.
    """
    by_doc_set = entity_stats.filter(F.col("with_entity") >= min_support).groupBy(
        "with_entity", "rows", "largest"
    )
    representatives = by_doc_set.agg(F.min("entity").alias("entity")).drop("rows")
    return null_safe_join(mentions.drop("size"), representatives, ["entity"], "inner")


def _find_risky_terms(
    contents: DataFrame,
    entities: DataFrame,
    doc_freqs: DataFrame,
    is_risky: Callable[[Column], Column],
    min_support: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``row`` and ``term`` for terms that disclose a recurring entity in their document.

    A pair with a support of two or more must occur outside the entity's largest document. That
    document is therefore only checked for candidates from the others, which avoids a cross product
    of entities and terms for documents such as address directories.
    """
    terms = semi_join(contents, entities.select("row").distinct(), ["row"])
    terms = terms.select("row", F.explode(F.concat("terms", "bared")).alias("term"))
    entities = entities.withColumn(
        "largest", F.when(F.lit(min_support > 1), F.col("largest"))
    )
    smaller_docs = entities.filter("NOT row <=> largest")
    pairs = null_safe_join(
        null_safe_join(terms, doc_freqs, ["term"], "inner"),
        smaller_docs,
        ["row"],
        "inner",
    )
    # Co-occurrence is bounded by the lower of the two document frequencies, which prunes most pairs.
    pairs = materialize(pairs.filter(is_risky(F.least("with_entity", "with_term"))))
    cooccurrences = pairs.groupBy(
        "entity", "term", "with_entity", "with_term", "largest"
    ).count()
    in_largest = terms.selectExpr("row AS largest", "term", "1 AS more")
    with_both = F.expr("count + coalesce(more, 0)")
    pair_counts = null_safe_join(cooccurrences, in_largest, ["largest", "term"])
    risky_pairs = materialize(
        pair_counts.filter((with_both >= min_support) & is_risky(with_both))
    )
    in_smaller = semi_join(pairs, risky_pairs, ["entity", "term"]).select("row", "term")
    return in_smaller.union(risky_pairs.filter("more = 1").select("largest", "term"))


def _find_risky_mention_terms(
    contents: DataFrame,
    entity_stats: DataFrame,
    doc_freqs: DataFrame,
    is_risky: Callable[[Column], Column],
    min_support: int,
) -> DataFrame:
    """Return ``row`` and ``term`` for terms from a rare entity's own mention that disclose it."""
    mention_terms = contents.selectExpr("row", "inline(echoes)").withColumn(
        "entity", F.xxhash64("entity")
    )
    rare_pairs = null_safe_join(
        mention_terms,
        entity_stats.filter(F.col("with_entity") < min_support),
        ["entity"],
        "inner",
    )
    pair_counts = null_safe_join(rare_pairs, doc_freqs, ["term"])
    pair_counts = pair_counts.withColumn(
        "with_term", F.coalesce("with_term", "with_entity")
    )
    return pair_counts.filter(is_risky(F.col("with_entity"))).select("row", "term")


def _document_frequencies(
    texts: DataFrame, contents: DataFrame, min_support: int
) -> DataFrame:
    """Compute document frequencies for terms and stems in at least ``min_support`` documents."""
    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, documents long"
    )
    exposed_terms = contents.select(
        F.explode("bared").alias("term"), F.lit(1).alias("documents")
    )
    doc_freqs = (
        partial_counts.unionByName(exposed_terms)
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )
    return doc_freqs.filter(F.col("with_term") >= min_support)


def _exceeds_max_disclosure(
    documents: int, max_disclosure: float, with_both: Column
) -> Column:
    information_content = F.log(documents / F.col("with_entity"))
    pmi = information_content + F.log(with_both / F.col("with_term"))
    return pmi > max_disclosure * information_content


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _COUNT_CHUNK_BYTES):
        tokens = tokenize(chunk["text"], split_punctuation=True)
        rows, term_ids, _ = count_pairs(tokens.rows, tokens.ids)
        yield pa.record_batch(
            {"term": tokens.terms, "documents": np.bincount(term_ids)}
        )
        prefixes = pc.utf8_slice_codeunits(tokens.terms, 0, _STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, "*", "").dictionary_encode()
        _, stem_ids, _ = count_pairs(rows, stems.indices.to_numpy()[term_ids])
        yield pa.record_batch(
            {"term": stems.dictionary, "documents": np.bincount(stem_ids)}
        )


def _stem(term: str) -> str:
    return f"{term[:_STEM_LENGTH]}*"


def _words_outside_spans(text: str, spans: list[dict]) -> list[re.Match]:
    """Return matches for the lowercased words that remain after blanking out the spans."""
    blanks = [(span["start"], span["end"], None) for span in spans]
    return list(
        _WORD_PATTERN.finditer(_apply_edits(text, blanks).translate(_LOWERCASE_TABLE))
    )


def _apply_edits(text: str, edits: list[tuple[int, int, str | None]]) -> str:
    """Apply possibly overlapping edits. An edit with no replacement fills its range with spaces."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if end > cursor:
            parts += [
                text[cursor:start],
                replacement or " " * (end - max(start, cursor)),
            ]
            cursor = end
    return "".join([*parts, text[cursor:]])


def _terms(text: str, spans: list[dict]) -> set[str]:
    words = {word[0] for word in _words_outside_spans(text, spans)}
    return {*words, *map(_stem, words)}


def _contents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the distinct entities, terms and stems from each document's full text.

    ``bared`` holds terms that only appear after masking because they were attached to a mention.
    ``echoes`` holds the terms of each mention that also occur elsewhere in the text.
    """
    for chunk in chunks(batches, _CONTENT_CHUNK_BYTES):
        records = []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist()):
            mentions = {
                (span["kind"], text[span["start"] : span["end"]]) for span in spans
            }
            entity_terms = [
                (normalize_entity(kind, mention), _terms(mention, []))
                for kind, mention in mentions
            ]
            terms, context_terms = _terms(text, []), _terms(text, spans)
            shared_terms = {
                (entity, term)
                for entity, mention_terms in entity_terms
                for term in mention_terms & context_terms
            }
            records.append(
                tuple(
                    map(
                        list,
                        (
                            dict(entity_terms),
                            terms,
                            context_terms - terms,
                            shared_terms,
                        ),
                    )
                )
            )
        element_types = dict.fromkeys(["entities", "terms", "bared"], pa.string()) | {
            "echoes": _MENTION_TERM_TYPE
        }
        columns = map(pa.array, zip(*records), map(pa.list_, element_types.values()))
        yield pa.record_batch([chunk["row"], *columns], names=["row", *element_types])


def _sanitize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        docs = chunk.to_pylist()
        results = [
            _sanitize_text(doc["text"], doc["spans"], set(doc["risky"] or ()))
            for doc in docs
        ]
        texts, spans = zip(*results)
        columns = [
            chunk["doc_id"],
            pa.array(texts, pa.string()),
            pa.array(spans, ARROW_SPANS_TYPE),
        ]
        yield pa.record_batch(columns, names=["doc_id", "text", "spans"])


def _sanitize_text(
    text: str, spans: list[dict], risky_terms: set[str]
) -> tuple[str, list[tuple]]:
    pii_spans = [(span["kind"], span["start"], span["end"]) for span in spans]
    edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in pii_spans]
    term_spans = []
    for word in _words_outside_spans(text, spans) if risky_terms else []:
        if word[0] in risky_terms:
            stem = _stem(word[0])
            can_generalize = len(word[0]) > _STEM_LENGTH and stem not in risky_terms
            term_spans.append(
                ("generalized" if can_generalize else "removed", *word.span())
            )
            edits.append((*word.span(), stem if can_generalize else "[REMOVED]"))
    return _apply_edits(text, edits), pii_spans + sorted(term_spans)
