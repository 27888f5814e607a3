"""Ingest raw responses from the landing zone into bronze."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.jobs.journal import quarantine, to_quarantine_rows
from tickmart.operators import broker, disclosures, routing
from tickmart.operators.redaction import mask_broker_payloads, mask_disclosure_pages
from tickmart.operators.rows import null_safe_join
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import stage, staging
from tickmart.sources.tables import AppendTable


def to_bronze_disclosures(pages: DataFrame) -> DataFrame:
    """Mask and deduplicate disclosure pages for bronze."""
    return mask_disclosure_pages(pages).dropDuplicates(list(disclosures.PAGE_KEY))


def to_bronze_broker_payloads(parsed: DataFrame) -> DataFrame:
    """Mask and deduplicate parsed broker payloads for bronze."""
    return mask_broker_payloads(parsed).drop("doc").dropDuplicates(["collection_id"])


def read_back(table: AppendTable, written: DataFrame) -> DataFrame:
    """Return the stored row for each key in ``written``, with nulls for keys that are not found."""
    return null_safe_join(
        written.select(*table.key), table.matching(written), table.key
    )


def route_responses(
    lake: Lake, payloads: DataFrame, polls: DataFrame, pages: DataFrame
) -> DataFrame:
    """Write accepted responses to the bronze table for their kind and quarantine the rest.

    Returns the routing decision for each response. Rejected responses are quarantined unmodified
    for replay, so the quarantine needs the same access controls as the landing zone.
    """
    with staging() as materialize, lake.collecting():
        routed_payloads = materialize(
            to_bronze_broker_payloads(
                routing.route_broker_payloads(broker.parse_payloads(payloads))
            )
        )
        routed_polls = materialize(
            routing.route_feed_polls(polls.dropDuplicates(["collection_id"]))
        )
        routed_pages = materialize(
            to_bronze_disclosures(routing.route_disclosure_pages(pages))
        )
        decisions = reduce(
            DataFrame.unionByName,
            [
                df.select(*routing.ROUTE_COLUMNS, "content")
                for df in (routed_payloads, routed_polls, routed_pages)
            ],
        )
        rejected = decisions.withColumn(
            "reason", F.when(~F.col("accepted"), "not_accepted")
        )
        lake.bronze.quotes.insert_absent(
            routed_payloads.filter("accepted AND kind = 'quote'")
        )
        lake.bronze.daily.insert_absent(
            routed_payloads.filter("accepted AND kind = 'daily'")
        )
        lake.bronze.feeds.insert_absent(routed_polls.filter("accepted"))
        lake.bronze.disclosures.insert_absent(routed_pages.filter("accepted"))
        quarantine(lake, to_quarantine_rows(rejected, F.col("kind")))
        return stage(decisions.drop("content"))


def archive_masked(lake: Lake, payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Archive masked copies of all broker payloads and disclosure requests, even rejected ones.

    Unparseable payloads cannot be masked, so only their ids are quarantined. Returns the copies.
    """
    broker_payloads = to_bronze_broker_payloads(
        broker.parse_payloads(payloads)
    ).selectExpr(
        "'broker' AS kind",
        "collection_id",
        "1 AS page_no",
        "changed_count",
        "payload AS redacted_json",
    )
    disclosure_requests = to_bronze_disclosures(pages).selectExpr(
        "'disclosure' AS kind",
        *disclosures.PAGE_KEY,
        "changed_count",
        "to_json(request) AS redacted_json",
    )
    records = stage(broker_payloads.unionByName(disclosure_requests))
    is_unreadable = F.expr("kind = 'broker' AND redacted_json IS NULL")
    masked = records.filter(~is_unreadable)
    unreadable = records.filter(is_unreadable).selectExpr(
        "collection_id", "'unreadable' AS reason", "string(NULL) AS content"
    )
    with lake.collecting():
        lake.bronze.masked_copies.insert_absent(masked)
        quarantine(lake, to_quarantine_rows(unreadable, "unknown"))
    return masked
