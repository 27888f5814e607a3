import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    ascii_lower,
    edge_case_rows,
    generate_text,
)
from tickmart.llm import near_duplicates, queries
from tickmart.llm.near_duplicates import (
    NearDuplicateMatcher,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tickmart.llm.probminhash import (
    build_shingles,
    compute_signatures,
    jaccard_similarities,
)


def shingle_weights(text, width=5):
    words = ascii_lower(text).split()
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows):
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in weights}
    for a, b in combinations(weights, 2):
        if (
            clusters[a] != clusters[b]
            and probability_jaccard(weights[a], weights[b]) > 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                n: low if cluster_id == high else cluster_id
                for n, cluster_id in clusters.items()
            }
    return clusters.items()


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{position % 2}"
    return " ".join(words)


def make_repetitive_texts():
    rng = random.Random(5)
    return [
        " ".join(rng.choices("abc", [5, 2, 1], k=k))
        for k in (1, 3, 20, 40, 80, 400, 3000)
    ]


def test_similarity_matches_reference_probability_jaccard():
    texts = make_repetitive_texts()
    shingles = build_shingles(pa.array(texts), 3)
    for i, text in enumerate(texts):
        expected = [
            probability_jaccard(shingle_weights(text, 3), shingle_weights(other, 3))
            for other in texts
        ]
        assert jaccard_similarities(
            shingles, i, np.arange(len(texts))
        ) == pytest.approx(expected)


def test_signatures_estimate_similarity_and_are_independent_of_batching():
    texts = make_repetitive_texts()
    shingles = build_shingles(pa.array(texts), 3)
    signatures = compute_signatures(shingles, 4096)
    exact_similarities = jaccard_similarities(shingles, 4, np.arange(len(texts)))
    assert (signatures == signatures[4]).mean(axis=1) == pytest.approx(
        exact_similarities, abs=0.03
    )
    for text, batch_signature in zip(texts, signatures):
        assert (
            compute_signatures(build_shingles(pa.array([text]), 3), 4096)[0]
            == batch_signature
        ).all()


@pytest.mark.parametrize(
    "matcher", [NearDuplicateMatcher(), NearDuplicateMatcher(bands=8, band_rows=1)]
)
def test_clusters_match_brute_force(spark, matcher):
    base_text = generate_text(1, 100)
    words = generate_text(2, 400).split()
    texts = [mutate_text(base_text, seed, 1 + seed % 4) for seed in range(70)]
    texts += [mutate_text(text, seed, 1) for seed, text in enumerate(texts, 100)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        generate_text(3, 44),
        generate_text(3, 54),
        generate_text(4, 44),
        generate_text(4, 55),
        generate_text(5, 60),
        generate_text(5, 60),
    ]
    rows = list(zip(random.Random(6).sample(range(999), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), matcher, block_bytes=8_000
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), brute_force_clusters(rows)
    )


def test_clusters_templated_pages_without_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    def count_unique_words(page):
        return 10 + page % 70

    def make_page_text(page):
        return " ".join(
            [template, *(f"w{page}x{n}" for n in range(count_unique_words(page)))]
        )

    monkeypatch.delattr(near_duplicates, "_blocks")
    template = " ".join(f"t{n}" for n in range(240))
    pages = range(1, 1500)
    data_dir = write_data_dir(
        tmp_path, [(page, make_page_text(page)) for page in pages]
    )
    # Any two pages share 236 shingles, so they reach 0.8 similarity with up to 59 unique words combined.
    expected = [
        (page, 1 if count_unique_words(page) + 10 <= 59 else page) for page in pages
    ]
    assert_same_rows(
        queries.group_near_duplicates(spark, data_dir).drop("is_first"), expected
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    duplicates = [
        (950, mutate_text(generate_text(903, 30_000), 1, 50)),
        (951, generate_text(909, 40).replace("a", "A")),
    ]
    docs_df = documents(spark, edge_case_rows() + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [900, 903, 904, 905, 906, 907, 907, 951]
    assert_same_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(doc_id, "own") for doc_id in expected],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
