"""Redaction of credentials before a response is stored."""

import json
import re
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickmart.functions.binding import let

MASK = "***redacted***"

# Credential fields in a broker payload and their replacement values.
HEADER_MASKS = {"Authorization": f"Bearer {MASK}", "appkey": MASK, "appsecret": MASK}
TOKEN_REQUEST_MASKS = {"appkey": MASK, "appsecret": MASK}
NON_SENSITIVE_TOKEN_FIELDS = ("token_type", "expires_in", "access_token_token_expired")

# Each JSON field maps to nested rules (dict), a mask (str) or an allowlist of fields (tuple).
_REDACTION_RULES = {
    "request": {"headers": HEADER_MASKS},
    "authentication": {
        "request": {"body": TOKEN_REQUEST_MASKS},
        "response": {"body": NON_SENSITIVE_TOKEN_FIELDS},
    },
}
_REDACTION_RESULT_TYPE = pa.struct([("text", pa.string()), ("changes", pa.int32())])


def mask_broker_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Redact ``payload`` and add ``changed_count``, the number of fields masked or removed.

    Credentials are replaced in the raw JSON text, so all other values keep their formatting and
    order, even with duplicate keys. Unparseable payloads are set to null because they could
    contain a secret anywhere.
    """
    valid_payload = F.when(F.col("doc").isNotNull(), F.col("payload"))
    redacted = _redact_json(
        F.when(~_needs_no_redaction(F.col("payload")), valid_payload)
    )
    return parsed_payloads.withColumns(
        {
            "changed_count": F.coalesce(redacted["changes"], F.lit(0)),
            "payload": F.coalesce(redacted["text"], valid_payload),
        }
    )


def mask_disclosure_pages(pages: DataFrame) -> DataFrame:
    """Mask the API key in ``request`` and add ``changed_count``."""
    api_key = F.col("request.params.crtfc_key")
    masked = F.col("request").withField(
        "params.crtfc_key", F.when(api_key.isNotNull(), MASK)
    )
    pages_with_count = pages.withColumn(
        "changed_count", F.when(api_key != MASK, 1).otherwise(0)
    )
    return pages_with_count.withColumn("request", masked)


def _needs_no_redaction(payload: Column) -> Column:
    """Check whether the payload already satisfies ``_REDACTION_RULES`` and can stay in the JVM.

    A duplicate key could hide a credential from path lookups. Spark's variant parser rejects
    duplicate keys; if the session allows them, no payload passes this check.
    """

    def build_checks(
        document: Column, path: str, rule: dict | tuple | str
    ) -> list[Column]:
        if isinstance(rule, dict):
            return [
                check
                for name in rule
                for check in build_checks(document, f"{path}.{name}", rule[name])
            ]
        value = F.try_variant_get(document, path, "string")
        if isinstance(rule, str):
            return [value.isNull() | (value == rule)]
        extra_keys = F.array_except(F.json_object_keys(value), F.lit(list(rule)))
        return [F.coalesce(F.array_size(extra_keys) == 0, F.lit(True))]

    def satisfies_rules(document: Column) -> Column:
        return reduce(
            and_, build_checks(document, "$", _REDACTION_RULES), document.isNotNull()
        )

    rejects_duplicate_keys = F.try_parse_json(F.lit('{"key": 0, "key": 0}')).isNull()
    return rejects_duplicate_keys & let(F.try_parse_json(payload), satisfies_rules)


def _redact_json(payload: Column) -> Column:
    """Apply ``_REDACTION_RULES`` to valid JSON; return its ``text`` and number of ``changes``."""
    separators = re.compile(r"[\s,:]*")

    def iter_fields(text):
        """Yield the name, raw text before the value, and raw value of each JSON object field."""
        decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        start = separators.match(text, 1).end()
        while text[start] != "}":
            name, name_end = decode(text, start)
            value_start = separators.match(text, name_end).end()
            value_end = decode(text, value_start)[1]
            yield name, text[start:value_start], text[value_start:value_end]
            start = separators.match(text, value_end).end()

    def redact(text, rule):
        if isinstance(rule, str):
            is_safe = text == "null" or (
                text.startswith('"') and json.loads(text) == rule
            )
            return (text, 0) if is_safe else (json.dumps(rule), 1)
        if rule is None or not text.startswith("{"):
            return text, 0
        parts, changes = [], 0
        for name, prefix, value in iter_fields(text):
            if isinstance(rule, tuple):
                new_value, field_changes = (value, 0) if name in rule else (None, 1)
            else:
                new_value, field_changes = redact(value, rule.get(name))
            parts += [prefix + new_value] if new_value else []
            changes += field_changes
        return "{" + ",".join(parts) + "}", changes

    @F.arrow_udf(from_arrow_type(_REDACTION_RESULT_TYPE))
    def mask_credentials(payloads: pa.Array) -> pa.Array:
        texts = (text.as_py() for text in payloads)
        return pa.array(
            [text and redact(text.strip(), _REDACTION_RULES) for text in texts],
            _REDACTION_RESULT_TYPE,
        )

    return mask_credentials(payload)
