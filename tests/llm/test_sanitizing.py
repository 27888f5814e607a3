import math
import random
import re
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    edge_case_rows,
    read_sample_rows,
    sha256,
)
from tickmart.llm import queries
from tickmart.llm.sanitizing import sanitize
from tickmart.sources import scratch

# All addresses and numbers below are synthetic test data.
CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
    return (
        16 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + doubled) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_sanitize(doc_id, text):
    spans_by_rule = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    ]
    return doc_id, *map(len, spans_by_rule), sha256(",".join(sum(spans_by_rule, [])))


def test_pii_rules_match_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.2",
        "256",
        "007",
        "+1",
        " ",
        "-",
        "(555)",
        "😀",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1.2.3.999.4.5.6.7", "1 " * 20_000, f"{CARD_NUMBER} 12345"]
    rows = [
        *read_sample_rows(sample_dir),
        *enumerate(texts),
        *(r for r in edge_case_rows() if r[0] != 904),
    ]
    result_df = queries.sanitize_personal_data(spark, write_data_dir(tmp_path, rows))
    assert_same_rows(
        result_df.drop("spans", "sanitized_text"),
        [reference_sanitize(*row) for row in rows],
    )


def test_quasi_identifiers_are_generalized_or_removed(spark):
    identifying_rows = [(1, "the Zorblax of Halvorsen: a@b.example")]
    identifying_rows.append((2, "A@b.example the halvorsen zorblax"))
    single_mention_rows = [(3, "the unicum c@d.example")]
    background_rows = [(n, "the hall of the others") for n in range(4, 60)]
    sanitized_df = sanitize(
        documents(spark, identifying_rows + single_mention_rows + background_rows)
    )
    rows_by_id = {row.doc_id: row for row in sanitized_df.collect()}
    assert rows_by_id[1].text == "the [REMOVED] of hal*: [EMAIL]"
    assert rows_by_id[1].spans == [
        ("email", 26, 37),
        ("generalized", 15, 24),
        ("removed", 4, 11),
    ]
    assert rows_by_id[2].text == "[EMAIL] the hal* [REMOVED]"
    assert rows_by_id[3].text == "the unicum [EMAIL]"
    assert all(rows_by_id[doc_id][1:] == (text, []) for doc_id, text in background_rows)


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The entity's information content is log(32 / 2). Its pointwise mutual information with
    # "harbor" is log((2 / 4) / (2 / 32)), which is 75% of that.
    rows = [(1, "harbor 10.0.0.1")] * 2 + [(2, "harbor")] * 2 + [(3, "hard")] * 28
    for threshold, expected in ((0.74, "har* [IP]"), (0.76, "harbor [IP]")):
        result_df = sanitize(documents(spark, rows), max_disclosure=threshold).drop(
            "spans"
        )
        assert_same_rows(result_df, [(1, expected)] * 2 + rows[2:])


def test_terms_are_counted_and_masked_at_any_distance_from_mention(spark):
    filler = "and " * 20_000
    rows = [
        (1, f"Halvorsen {filler}a@b.example"),
        (2, f"a@b.example {filler}Halvorsen"),
    ]
    rows += [(3, "Zorblax c@d.example")] * 8 + [(4, f"Zorblax {filler}c@d.example")]
    background_rows = [(5, "hall and others")] * 200
    result_rows = sanitize(documents(spark, rows + background_rows)).collect()
    assert Counter(
        (row.doc_id, row.text.replace(filler, "... ")) for row in result_rows
    ) == {
        (1, "hal* ... [EMAIL]"): 1,
        (2, "[EMAIL] ... hal*"): 1,
        (3, "[REMOVED] [EMAIL]"): 8,
        (4, "[REMOVED] ... [EMAIL]"): 1,
        (5, "hall and others"): 200,
    }


def test_counts_words_inside_or_attached_to_mention(spark):
    rows = [(1, "zorblax@b.example")] * 9 + [(2, "Zorblax: zorblax@b.example")]
    rows += [(3, "quux10.0.0.1")] * 2
    background_rows = [(4, "others")] * 100
    expected = (
        [(1, "[EMAIL]")] * 9 + [(2, "[REMOVED]: [EMAIL]")] + [(3, "[REMOVED][IP]")] * 2
    )
    assert_same_rows(
        sanitize(documents(spark, rows + background_rows)).drop("spans"),
        expected + background_rows,
    )


def test_masked_words_match_brute_force_cooccurrence_counts(spark):
    rng, docs = random.Random(5), []
    for _ in range(300):
        owners = rng.sample(range(90), rng.choice([0, 0, 1, 1, 3]))
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(80)]
        words += [f"name{owner // 2}" for owner in owners if rng.random() < 0.8]
        docs.append(
            (
                [f"{prefix}{owner}@b.example" for owner in owners for prefix in "uv"],
                words,
            )
        )
    doc_counts = Counter(
        item for entities, words in docs for item in {*entities, *words}
    )
    pair_counts = Counter(
        (e, word) for entities, words in docs for e in entities for word in set(words)
    )

    def is_risky(entity, word):
        entity_prob = doc_counts[entity] / len(docs)
        pair_count = pair_counts[entity, word]
        return pair_count >= 2 and math.log(
            pair_count / doc_counts[word] / entity_prob
        ) > -0.8 * math.log(entity_prob)

    expected = [
        [w for w in words if any(is_risky(e, w) for e in entities)]
        for entities, words in docs
    ]
    texts = [" ".join(entities + words) for entities, words in docs]
    assert sum(map(len, expected)) > 50
    for row in sanitize(documents(spark, list(enumerate(texts)))).collect():
        masked_spans = sorted(
            (start, end) for kind, start, end in row.spans if kind != "email"
        )
        assert [
            texts[row.doc_id][start:end] for start, end in masked_spans
        ] == expected[row.doc_id]


def test_masks_all_names_in_duplicated_contact_list(spark):
    names = " ".join(f"name{n}" for n in range(5_000))
    addresses = " ".join(f"box{n}@b.example" for n in range(5_000))
    background_rows = [(2, "nameless")] * 50
    result_df = sanitize(
        documents(spark, [(1, f"{names} {addresses}")] * 2 + background_rows)
    )
    masked_text = " ".join(["nam*"] * 5_000 + ["[EMAIL]"] * 5_000)
    assert_same_rows(result_df.drop("spans"), [(1, masked_text)] * 2 + background_rows)


def test_contact_list_with_individually_repeated_entries_avoids_cartesian_product(
    spark, monkeypatch
):
    original_write = scratch._write_and_read
    row_counts = []

    def write_and_count(df, directory):
        row_counts.append((materialized_df := original_write(df, directory)).count())
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    entries = [f"name{n} box{n}@b.example" for n in range(5_000)]
    result_df = sanitize(
        documents(spark, [(1, " ".join(entries)), *((2, entry) for entry in entries)])
    )
    expected = [(1, " ".join(["nam* [EMAIL]"] * 5_000))] + [(2, "nam* [EMAIL]")] * 5_000
    assert_same_rows(result_df.drop("spans"), expected)
    assert max(row_counts) < 3 * len(entries)


def test_masks_name_matching_email_address_on_single_occurrence(spark):
    text = "Ingrid Halvorsen, for example, write to ingrid.halvorsen@example.org"
    background_rows = [(2, "an example of a hall")] * 50
    result_df = sanitize(documents(spark, [(1, text), *background_rows])).drop("spans")
    assert_same_rows(
        result_df,
        [(1, "[REMOVED] hal*, for example, write to [EMAIL]"), *background_rows],
    )


def test_handles_edge_case_rows_and_overlapping_mentions(spark):
    long_word = "x" * 200_000
    rows = [
        *edge_case_rows(),
        (None, "+1.2.3.4 567 89"),
        (None, f"{long_word} @ {'9' * 200_000} a@b.c"),
    ]
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected += [(None, "[PHONE]"), (None, f"{long_word} @ {'9' * 200_000} [EMAIL]")]
    assert_same_rows(sanitize(documents(spark, rows)).drop("spans"), expected)


def test_empty_table(spark, tmp_path):
    assert (
        queries.sanitize_personal_data(spark, write_data_dir(tmp_path, [])).collect()
        == []
    )
