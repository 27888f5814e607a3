"""Operators for the paginated company filings list: entries, latest versions and page requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.parsing import parse_day
from tickmart.functions.text import trim_space
from tickmart.operators.rows import first_per_key, with_match_flag

# The list API's status codes for "success" and "no results", and its default parameters.
ACCEPTED_STATUSES = ("000", "013")
DEFAULT_PARAMETERS = {
    "last_reprt_at": "Y",
    "sort": "date",
    "sort_mth": "desc",
    "page_count": "100",
}

PAGE_KEY = ("collection_id", "page_no")
ENTRY_ORDER = ("collected_at", *PAGE_KEY, "position")
FILING_STRING_COLUMNS = (
    "corp_code",
    "corp_name",
    "stock_code",
    "corp_cls",
    "report_name",
    "filer_name",
    "remark",
    "collection_id",
)


def is_accepted() -> Column:
    return F.coalesce(
        F.col("response.body.status").isin(*ACCEPTED_STATUSES), F.lit(False)
    )


def flatten_list_entries(pages: DataFrame) -> DataFrame:
    """Explode deduplicated, accepted pages into one row per entry, with its JSON as ``content``.

    ``reason`` holds the rejection reason for invalid entries and is null for valid ones.
    """
    entries = (
        pages.filter(is_accepted())
        .selectExpr(
            *PAGE_KEY, "source", "collected_at", "response.body.list AS entries"
        )
        .dropDuplicates(list(PAGE_KEY))
        .selectExpr("* EXCEPT (entries)", "posexplode(entries) AS (index, entry)")
    )
    key_columns = {
        "disclosure_id": trim_space(F.col("entry.rcept_no")),
        "event_date": parse_day(trim_space(F.col("entry.rcept_dt"))),
    }
    return entries.withColumns(key_columns).selectExpr(
        "* EXCEPT (index, entry)",
        "index + 1 AS position",
        "CAST(event_date AS TIMESTAMP_NTZ) AS event_at",
        "entry.corp_code",
        "entry.corp_name",
        "nullif(entry.stock_code, '') AS stock_code",
        "nullif(entry.corp_cls, '') AS corp_cls",
        "entry.report_nm AS report_name",
        "nullif(entry.flr_nm, '') AS filer_name",
        "nullif(entry.rm, '') AS remark",
        """CASE WHEN coalesce(disclosure_id, '') = '' THEN 'no_id'
                WHEN event_date IS NULL THEN 'bad_date' END AS reason""",
        "to_json(entry) AS content",
    )


def filings(pages: DataFrame) -> DataFrame:
    """Return the entries with a valid ID and date. A filing may appear more than once."""
    return (
        flatten_list_entries(pages).filter("reason IS NULL").drop("reason", "content")
    )


def get_latest_versions(entries: DataFrame) -> DataFrame:
    """Return the most recently collected entry and the version count per filing and date."""
    version = F.struct("event_at", *FILING_STRING_COLUMNS, "source", "collected_at")
    return (
        entries.groupBy("event_date", "disclosure_id")
        .agg(
            F.max_by(version, F.struct(*ENTRY_ORDER)).alias("latest"),
            F.count("*").alias("version_count"),
        )
        .select("event_date", "disclosure_id", "latest.*", "version_count")
    )


def build_page_manifests(pages: DataFrame) -> DataFrame:
    """Extract list metadata from each collection's lowest-numbered page, omitting the API key."""
    parameter_exprs = [
        f"coalesce(nullif(request.params.{name}, ''), '{default}') AS {name}"
        for name, default in DEFAULT_PARAMETERS.items()
    ]
    return first_per_key(pages, ["collection_id"], ["page_no"]).selectExpr(
        *PAGE_KEY,
        "response.body.status",
        "response.body.message",
        "greatest(response.body.total_page, 1) AS total_page",
        "response.body.total_count",
        "request.params.bgn_de",
        "request.params.end_de",
        *parameter_exprs,
    )


def build_page_requests(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one request per page reported by an accepted page 1, flagging collected pages."""
    accepted_manifests = manifests.filter(
        (F.col("page_no") == 1) & F.col("status").isin(*ACCEPTED_STATUSES)
    )
    requests = accepted_manifests.selectExpr(
        "collection_id",
        "explode(sequence(1, total_page)) AS page_no",
        "total_page",
        "total_count",
        "bgn_de",
        "end_de",
        *DEFAULT_PARAMETERS,
    )
    return with_match_flag(
        requests, pages.filter(is_accepted()), PAGE_KEY, "is_collected"
    )
