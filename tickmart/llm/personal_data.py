"""PII detection rules for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Rule(NamedTuple):
    """A PII pattern with a cheap regex prefilter (``hint``) and match validator (``is_valid``)."""

    hint: str
    pattern: str
    is_valid: Callable[[str], bool]


def _extract_digits(value: str) -> str:
    return regex.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


def _is_phone_number(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# On failure, (*SKIP) skips the whole run of characters. Every later start position in the run
# would fail the same way, and retrying them all takes quadratic time.
RULES = {
    "email": Rule(
        "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": Rule(
        r"[0-9]\.[0-9]+\.", r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address
    ),
    "card": Rule(
        r"(?:[0-9][\x20-]?){16}", r"[0-9](?:[\x20-]?[0-9]++)+", _is_card_number
    ),
    "phone": Rule(r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}


def normalize_entity(kind: str, value: str) -> str:
    """Return a canonical key for different formats of the same address or number."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def find_pii_spans(text: Column) -> Column:
    """Return each rule's valid leftmost non-overlapping matches, ordered by rule and then start.

    Offsets are in code points. Matches of different rules may overlap. Null text has no matches.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_personal_data(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for kind, rule in RULES.items():
            is_candidate = pc.match_substring_regex(texts, rule.hint).fill_null(False)
            for row in np.flatnonzero(is_candidate):
                matches = regex.finditer(rule.pattern, texts[row].as_py())
                spans[row] += [
                    (kind, *m.span()) for m in matches if rule.is_valid(m[0])
                ]
        return pa.array(spans, ARROW_SPANS_TYPE)

    return find_personal_data(text)
