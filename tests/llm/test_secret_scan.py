import math
import random
import re
import string
import sysconfig
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    edge_case_rows,
    read_sample_rows,
    sha256,
)
from tickmart.llm import queries
from tickmart.llm.secret_samples import build_labelled_tokens
from tickmart.llm.secret_scan import MarkovJudge, SecretScanner

# All keys and passwords below are synthetic test data.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "Q7X2" * 4
UNMARKED = "zX9qK2vLp8Wm4RtY7bNc3HdF"
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    return SecretScanner(MarkovJudge.fit(build_labelled_tokens(docs_df)))


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return doc_id, *counts, sha256(",".join(span[2] for span in spans))


def test_secret_rules_match_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    fragments = [
        "Token",
        "API_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "😀",
        HEX,
        ACCESS,
        "AKIA",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += ["token: token: abcdefgh", HEX[1:], ACCESS[:-1], f"é {HEX}" * 700]
    rows = read_sample_rows(sample_dir) + edge_case_rows() + list(enumerate(texts))
    scanned_df = queries.scan_secrets(spark, write_data_dir(tmp_path, rows))
    assert_same_rows(scanned_df.drop("spans"), [reference_scan(*row) for row in rows])
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "RDD", "Exchange")
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, scanner):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        HEX[:16],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(60)
    ]
    identifiers = """getUserAccountSettings MAX_CONNECTION_TIMEOUT internationalization
        /usr/local/share/documents request_handler_factory AbstractProviderFactory2""".split()
    scanned_df = scanner.scan(documents(spark, list(enumerate(keys + identifiers))))
    flagged = {
        row.text
        for row in scanned_df.filter("array_contains(secrets.kind, 'random')").collect()
    }
    assert len(flagged) >= 0.97 * len(keys) and not flagged & set(identifiers)


def test_low_false_positive_rate_on_stdlib_identifiers(spark, scanner):
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    source_files = [*stdlib_dir.glob("*.py"), *stdlib_dir.glob("[!st]*/*.py")]
    definition_pattern = rb"(?:def|class) ([A-Za-z_]\w{15,})"
    identifiers = {
        name.decode()
        for path in source_files
        for name in re.findall(definition_pattern, path.read_bytes())
    }
    scanned_df = scanner.scan(documents(spark, list(enumerate(identifiers))))
    flagged = [
        row.text
        for row in scanned_df.filter("array_contains(secrets.kind, 'random')").collect()
    ]
    camel_cased = [name for name in identifiers if "_" not in name]
    assert len(camel_cased) > 300 and len(flagged) < 0.005 * len(camel_cased), flagged


def test_log_ratio_matches_hand_computed_transition_probabilities(spark):
    def transition_prob(transition_count, outgoing_count):
        return 0.98 * (transition_count + 0.1) / (outgoing_count + 66 * 0.1) + 0.02 / 66

    rows = [("abb", True), ("ab", False), ("ba", False), ("aa", False)]
    classifier = MarkovJudge.fit(
        spark.createDataFrame(rows, "token string, is_random boolean")
    )
    key_likelihood = (
        transition_prob(1, 1) * transition_prob(1, 1) * transition_prob(0, 1)
    )
    identifier_likelihood = (
        transition_prob(2, 3) * transition_prob(1, 2) * transition_prob(1, 1)
    )
    log_ratio = spark.range(1).select(classifier.log_ratio(F.lit("aba"))).first()[0]
    assert log_ratio == pytest.approx(math.log(key_likelihood / identifier_likelihood))


def test_prose_is_not_flagged(spark, sample_dir, scanner):
    prose_df = queries.read_table(spark, sample_dir, "documents").filter(
        "text NOT LIKE '%token%'"
    )
    assert scanner.scan(prose_df).filter("size(secrets) > 0").count() == 0


def test_log_ratio_sign_matches_training_labels(spark):
    rows = [("ab", True), ("ba", False), (None, True), ("ab", None), ("é", False)] * 50
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    classifier = MarkovJudge.fit(samples_df)
    log_ratios = (
        spark.range(1)
        .select(*(classifier.log_ratio(F.lit(t)) for t in ("ab", "ba", "")))
        .first()
    )
    assert log_ratios[0] > 10 and log_ratios[1:] == (pytest.approx(-log_ratios[0]), 0)


def test_redaction_merges_overlapping_spans(spark, scanner):
    cases = {
        f'😀é token = "{HEX}" and {ACCESS}.': '😀é [REDACTED]" and [REDACTED].',
        f"{UNMARKED} ñ {HEX}": "[REDACTED] ñ [REDACTED]",
        f"{HEX} " * 3000: "[REDACTED] " * 3000,
    }
    unchanged_rows = [
        *edge_case_rows(),
        (99, f"{'-' * 40} {'_/' * 20} XXXX-XXXX-XXXX-XXXX"),
    ]
    redacted_df = scanner.redact(documents(spark, [*enumerate(cases), *unchanged_rows]))
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*enumerate(cases.values()), *unchanged_rows],
    )


def test_empty_table(spark, tmp_path):
    assert queries.scan_secrets(spark, write_data_dir(tmp_path, [])).collect() == []
