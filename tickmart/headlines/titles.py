"""Headline standardization. All matching runs on the standardized title."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.markup import unescape_html
from tickmart.functions.text import collapse_whitespace
from tickmart.operators.rows import with_column_evaluated_once


@dataclass(frozen=True)
class Publisher:
    """A feed's headline suffix: ``- name``, ``| name`` or a case-insensitive ``| tag``."""

    name: str = "가상일보"
    tag: str = "QX"


def standardize(title: Column, publisher: Publisher = Publisher()) -> Column:
    """Unescape HTML, collapse whitespace and strip the publisher suffix. Null becomes empty."""
    text = collapse_whitespace(unescape_html(F.coalesce(title, F.lit(""))))
    text = F.regexp_replace(text, f"[-|] ?{re.escape(publisher.name)}.*", "")
    return F.trim(F.regexp_replace(text, rf"(?iu)\| ?{re.escape(publisher.tag)}.*", ""))


def with_standardized_title(
    df: DataFrame, publisher: Publisher = Publisher()
) -> DataFrame:
    """Add ``standardized_title``, derived from the ``title`` column."""
    return with_column_evaluated_once(
        df, "standardized_title", standardize(F.col("title"), publisher)
    )
