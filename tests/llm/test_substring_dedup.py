import random

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_data_dir,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tickmart.llm import queries
from tickmart.llm.anchors import AnchorSearch
from tickmart.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(docs: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, deduplicated text, removed word count and duplicate spans."""
    first_occurrences, expected = {}, []
    for doc_id, text in sorted(docs):
        words, removed_positions, repeats = text.split(), set(), []
        for start in range(len(words) - window + 1):
            source_id, source_start = first_occurrences.setdefault(
                tuple(words[start : start + window]), (doc_id, start)
            )
            if (source_id, source_start) == (doc_id, start):
                continue
            removed_positions.update(range(start, start + window))
            prev_start, prev_end, *prev_source = repeats[-1] if repeats else (0, None)
            if prev_end == start + window - 1 and prev_source == [
                source_id,
                source_start - (start - prev_start),
            ]:
                repeats[-1] = (prev_start, prev_end + 1, *prev_source)
            else:
                repeats.append((start, start + window, source_id, source_start))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append(
            (doc_id, " ".join(remaining_words), len(removed_positions), repeats)
        )
    return expected


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    tie_break_rows = [
        (907, generate_text(908, 39) + " more"),
        (None, generate_text(909, 30)),
        (908, "la " * 500),
    ]
    data_dir = write_data_dir(
        tmp_path, read_sample_rows(sample_dir) + edge_case_rows() + tie_break_rows
    )
    result_df = queries.remove_repeated_passages(spark, data_dir)
    assert_matches_sql(
        result_df, queries.get_reference_sql("remove_repeated_passages"), data_dir
    )


@pytest.mark.parametrize("window", [1, 6, 9, 20])
def test_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(0, 60).split()
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(60)]
    for seed in range(1, 120):
        excerpt = passage[rng.randrange(30) :][: window + rng.randint(-1, 3)]
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 23),
                    *excerpt,
                    generate_text(-seed, seed % 3),
                ]
            ).strip()
        )
    docs = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    deduped_df = remove_duplicate_substrings(
        documents(spark, docs), window, segment_bytes=5000
    )
    actual_df = deduped_df.selectExpr("doc_id", "trim(text)", "n_removed", "repeats")
    assert_same_rows(actual_df, brute_force_dedup(docs, window))


@pytest.mark.parametrize("id_shift", [0, 1000])
def test_incremental_dedup_orders_new_batch_after_earlier_batches(spark, id_shift):
    rng = random.Random(3)
    passage = generate_text(0, 80).split()
    docs = [
        (
            n,
            " ".join(
                [
                    generate_text(n, n % 17 + 1),
                    *passage[rng.randrange(50) :][: 18 + n % 8],
                ]
            ),
        )
        for n in range(1, 120)
    ]
    earlier_df = documents(
        spark, [(n + id_shift, text) for n, text in docs[:40]] + [(id_shift, None)]
    )
    deduped_df = remove_duplicate_substrings(
        documents(spark, docs[40:]), segment_bytes=4000, earlier=earlier_df
    )
    actual_df = deduped_df.selectExpr("doc_id", "trim(text)", "n_removed", "repeats")
    assert_same_rows(actual_df, brute_force_dedup(docs, 20)[40:])
    assert (
        remove_duplicate_substrings(documents(spark, []), earlier=earlier_df).collect()
        == []
    )


def test_earlier_batches_emit_anchors_but_no_probes():
    search = AnchorSearch(window=20, buckets=3, first_new=1)
    docs = pa.table({"place": [0], "text": [generate_text(1, 300)]})
    probe_output = search.probe((pa.scalar(0, pa.int32()),), docs).to_pydict()
    assert [sum(map(len, probe_output[field])) for field in ("anchors", "probes")] == [
        30,
        0,
    ]


def test_uses_later_anchor_when_first_match_is_too_short(spark):
    prefix = generate_text(1, 15)
    passage = f"{generate_text(1, 15)} {generate_text(2, 5)}"
    docs = [
        (1, f"{prefix} {generate_text(3, 30)}"),
        (2, passage),
        (3, f"{generate_text(4, 7)} {passage} end"),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, docs))
    assert_same_rows(
        deduped_df.select("doc_id", "repeats"), [(1, []), (2, []), (3, [(7, 27, 2, 0)])]
    )


def test_preserves_whitespace_and_other_columns(spark):
    docs = [
        (1, "a b c"),
        (2, "\n x\t\ta  b\nc \r\ny z "),
        (3, None),
        (4, " a b c"),
        (5, "A b c"),
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, docs).selectExpr("*", "0 AS repeats", "7 AS others"), 3
    )
    assert_same_rows(
        deduped_df.select("place", "text", "n_words", "others"),
        [
            (1, "a b c", 3, 7),
            (2, "\n x\t\ty z ", 5, 7),
            (3, None, 0, 7),
            (4, " ", 3, 7),
            (5, "A b c", 3, 7),
        ],
    )
    assert (
        set(CONFLICTING_COLUMNS) < set(deduped_df.columns)
        and deduped_df.columns.count("repeats") == 1
    )


def test_documents_are_scanned_and_shuffled_once(spark, sample_dir):
    result_df = queries.remove_repeated_passages(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2


def test_segment_emits_frequent_passage_at_most_twice():
    search = AnchorSearch(window=20, buckets=3)
    docs = pa.table({"place": range(500), "text": [generate_text(1, 30)] * 500})
    probe_output = search.probe((pa.scalar(0, pa.int32()),), docs).to_pydict()
    assert [sum(map(len, probe_output[field])) for field in ("anchors", "probes")] == [
        3,
        2 * 21 - 3,
    ]


def test_empty_table_and_invalid_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        remove_duplicate_substrings(documents(spark, []), 0)
