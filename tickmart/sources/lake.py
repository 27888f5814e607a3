"""Data lake layout: the path, schema, key and partitioning of every stored table."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.parsing import extract_date
from tickmart.headlines.classifier import CLASSIFICATION_COLUMNS
from tickmart.operators import broker, disclosures, star
from tickmart.operators.ledger import FILE_KEY, MANIFEST_KEY
from tickmart.operators.monitoring import RESULT_FIELDS
from tickmart.sources import files
from tickmart.sources.id_index import IdIndex
from tickmart.sources.inputs import SCHEMAS
from tickmart.sources.loads import FactTable, CommitLog, TransactionalTable
from tickmart.sources.tables import (
    AppendTable,
    ChangeLog,
    KeyedTable,
    PollLog,
    VersionedTable,
)

SOURCES = ("quotes", "bars", "news", "filings")
SERVING_SCHEMA = "serving"


def _columns_ddl(data_type: str, names: Iterable[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_CLASSIFICATION_DDL = _columns_ddl("STRING", CLASSIFICATION_COLUMNS)
_SILVER_FILE_DDL = """silver_path STRING, source STRING, collection_id STRING,
    collected_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ"""
_ARTICLE_DDL = f"""{_SILVER_FILE_DDL}, source_feed STRING, source_feed_name STRING, article_id STRING,
    article_url STRING, title STRING, description STRING, author STRING,
    category_names ARRAY<STRING>, published_at TIMESTAMP_NTZ, published_date DATE,
    {_CLASSIFICATION_DDL}"""
_FILING_DDL = f"""event_date DATE, disclosure_id STRING, event_at TIMESTAMP_NTZ,
    {_columns_ddl("STRING", disclosures.FILING_STRING_COLUMNS)}, source STRING, collected_at STRING"""
_PRICE_MEASURES_DDL = """open_price DECIMAL(18,2), high_price DECIMAL(18,2), low_price DECIMAL(18,2),
    change_rate DECIMAL(9,4), volume_accumulated BIGINT, trade_amount_accumulated DECIMAL(18,2)"""
_LOAD_METADATA_DDL = "loaded_at TIMESTAMP_NTZ, dag_id STRING, run_id STRING"
_AUDIT_DDL = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
_QUALITY_RESULT_DDL = f"result_path STRING, {_columns_ddl('STRING', RESULT_FIELDS)}, checked_at TIMESTAMP_NTZ"
_FILE_TIMESTAMPS_DDL = """source STRING, silver_path STRING, first_listed_at TIMESTAMP_NTZ,
    loaded_at TIMESTAMP_NTZ"""
# On a local file system, Hadoop writes a checksum file per data file, which would double the many
# small files in per-stock partitions. Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Lake:
    """All tables under one root path, grouped into four zones. Tables are created on first write.

    Broker data is partitioned by date. ``stock_folders`` adds a subpartition per polled stock,
    which suits large batches; without it, a one-minute run writes a few files instead of one per
    stock. A table's first write sets its partitioning, and later writes follow it.

    ``schema`` is the Spark catalog schema in which loads publish the serving views.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stock_folders: bool = False,
        lock_wait_seconds: float = 30,
        schema: str = SERVING_SCHEMA,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock_wait_seconds = lock_wait_seconds
        stock_partition_columns = ["polled_code"] if stock_folders else []
        self.schema = schema
        self.loads = CommitLog(spark, f"{self.root}/ops/finished_loads")
        self.bronze = Bronze(
            spark, f"{self.root}/bronze", self.loads, stock_partition_columns
        )
        self.silver = Silver(
            spark, f"{self.root}/silver", self.loads, stock_partition_columns
        )
        self.mart = MartTables(spark, f"{self.root}/mart", self.loads)
        self.ops = Ops(spark, f"{self.root}/ops", self.loads)

    @contextmanager
    def collecting(self, *sources: str) -> Iterator[None]:
        """Hold the bronze and silver write locks for ``sources`` (default: all ``SOURCES``)."""
        with ExitStack() as stack:
            for source in sorted(sources or SOURCES):
                stack.enter_context(self._lock(f"collect_{source}"))
            yield

    def journaling(self) -> AbstractContextManager[None]:
        """Return the lock for tables all collectors share: manifests, check results, quarantine.

        It is only held for individual writes, so callers wait without a timeout.
        """
        return self.patient()._lock("journal")

    def patient(self) -> "Lake":
        """Return a copy of this lake with no lock timeout, for writers such as streaming jobs."""
        lake = copy(self)
        lake._lock_wait_seconds = math.inf
        return lake

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Run a load transaction under the write lock for the mart, ledger and load reports.

        The block reads its own writes. They become visible to other readers atomically when it
        exits, and are never committed if it raises or its process dies.
        """
        with self._lock("load"), self.loads.running():
            yield

    def publishing(self) -> AbstractContextManager[None]:
        """Return the lock for updating the lake's catalog entries. It is only held briefly."""
        return self.patient()._lock("publish")

    def picking_up(self) -> AbstractContextManager[None]:
        """Return the lock for ingesting new files from landing directories."""
        return self._lock("pick_up")

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/streams/{name}"

    def _lock(self, name: str) -> AbstractContextManager[None]:
        return files.lock(
            self.spark, f"{self.root}/locks/{name}", self._lock_wait_seconds
        )


def read_partitions_for_files(table: KeyedTable, silver_files: DataFrame) -> DataFrame:
    """Read only the date partitions named in the silver paths. May include other files' rows."""
    partition_column = table.partition_by[0]
    partition_date = F.regexp_extract(
        "silver_path", f"/{partition_column}=([^/]+)", 1
    ).try_cast("date")
    return table.near(
        silver_files.select("silver_path", partition_date.alias(partition_column))
    )


@dataclass(frozen=True)
class Zone:
    spark: SparkSession
    root: str
    loads: CommitLog
    by_stock: Sequence[str] = ()

    @property
    def _stock_options(self) -> dict[str, str]:
        return _NO_CHECKSUM_OPTIONS if self.by_stock else {}

    def _appended(self, name: str, columns: str, **table_options) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{name}", columns, **table_options)

    def _versioned(self, name: str, columns: str, **table_options) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", columns, **table_options
        )

    def _loaded[Kind](
        self, table_class: type[Kind], name: str, columns: str, **table_options
    ) -> Kind:
        return table_class(
            self.spark,
            f"{self.root}/{name}",
            columns,
            loads=self.loads,
            **table_options,
        )


class Bronze(Zone):
    """Raw responses stored as JSON Lines, with credentials redacted."""

    @cached_property
    def quotes(self) -> AppendTable:
        return self._broker_payloads("quotes")

    @cached_property
    def daily(self) -> AppendTable:
        return self._broker_payloads("daily")

    @cached_property
    def feeds(self) -> AppendTable:
        return self._polls(
            "feeds",
            f"{SCHEMAS['feed_payloads']}, collected_date DATE, polled_feed STRING",
            ["collected_date", "polled_feed"],
            collected_date=extract_date(F.col("collected_at")),
            polled_feed=F.col("source_feed"),
        )

    @cached_property
    def disclosures(self) -> AppendTable:
        """Disclosure list pages, partitioned by the requested date range."""
        date_range = F.concat(
            "request.params.bgn_de", F.lit("-"), "request.params.end_de"
        )
        return self._appended(
            "disclosures",
            f"{SCHEMAS['disclosure_pages']}, requested_range STRING",
            key=disclosures.PAGE_KEY,
            partition_by=["requested_range"],
            derived={"requested_range": date_range},
            file_format="json",
        )

    @cached_property
    def page_manifests(self) -> AppendTable:
        """Pagination metadata from the lowest-numbered page of each list collection."""
        return self._appended(
            "page_manifests",
            f"""collection_id STRING, page_no INT, status STRING, message STRING, total_count INT,
            total_page INT, bgn_de STRING, end_de STRING,
            {_columns_ddl("STRING", disclosures.DEFAULT_PARAMETERS)}, poll_day DATE""",
            key=["collection_id"],
            partition_by=["poll_day"],
            derived={"poll_day": extract_date(F.col("collection_id"))},
            file_format="json",
        )

    @cached_property
    def masked_copies(self) -> AppendTable:
        """Redacted copies of all API calls that carried a credential, including rejected calls."""
        return self._appended(
            "masked_copies",
            "kind STRING, collection_id STRING, page_no INT, redacted_json STRING, poll_day DATE",
            key=["kind", *disclosures.PAGE_KEY],
            partition_by=["poll_day", "kind"],
            derived={"poll_day": extract_date(F.col("collection_id"))},
            file_format="json",
        )

    def _broker_payloads(self, name: str) -> AppendTable:
        columns = "collection_id STRING, polled_code STRING, collected_date DATE, payload STRING"
        return self._polls(name, columns, ["collected_date", *self.by_stock])

    def _polls(
        self, name: str, columns: str, partition_columns: list[str], **derived: Column
    ) -> PollLog:
        path = f"{self.root}/{name}"
        columns = f"{columns}, span STRING"
        table_args = ["collection_id"], [*partition_columns, "span"], derived
        return PollLog(
            self.spark, path, columns, *table_args, store_options=self._stock_options
        )


class Silver(Zone):
    """Typed rows. A ``silver_path`` identifies a logical load unit; many share a physical file."""

    @cached_property
    def quotes(self) -> AppendTable:
        return self._appended(
            "quotes",
            f"""{_SILVER_FILE_DDL}, {_columns_ddl("STRING", ["stock_code", *star.STOCK_ATTRIBUTES])},
            price_at TIMESTAMP_NTZ, price_date DATE, {_columns_ddl("DOUBLE", broker.QUOTE_NUMERIC_FIELDS)},
            {_columns_ddl("BOOLEAN", broker.QUOTE_FLAG_FIELDS)}, polled_code STRING""",
            key=["silver_path"],
            partition_by=["price_date", *self.by_stock],
            lookup_by="silver_path",
            store_options=self._stock_options,
        )

    @cached_property
    def compacted_quotes(self) -> VersionedTable:
        """Single-row quote files, compacted into a few large files per day."""
        return self._versioned(
            "compacted_quotes",
            SCHEMAS["silver_quotes"],
            key=[*star.QUOTE_KEY, "silver_path"],
            partition_by=["price_date"],
        )

    @cached_property
    def bars(self) -> AppendTable:
        """All collected bars, including placeholders and duplicate dates."""
        return self._appended(
            "bars",
            f"""{_SILVER_FILE_DDL}, position INT, {_columns_ddl("STRING", broker.STOCK_FIELDS)},
            price_date DATE, {_columns_ddl("DOUBLE", broker.BAR_NUMERIC_FIELDS)}, collected_date DATE""",
            key=["collection_id", "position"],
            partition_by=["collected_date"],
            derived={"collected_date": F.col("collected_at").cast("date")},
        )

    @cached_property
    def articles(self) -> VersionedTable:
        """The latest record of each article per feed, with its classification."""
        return self._versioned(
            "articles",
            _ARTICLE_DDL,
            key=["source_feed", "published_date", "article_id"],
            partition_by=["published_date"],
        )

    @cached_property
    def first_sightings(self) -> AppendTable:
        """The earliest polled version of each article file, retained for a later load."""
        return self._appended(
            "first_sightings",
            f"{_ARTICLE_DDL}, position INT",
            key=["silver_path"],
            partition_by=["published_date"],
            lookup_by="silver_path",
        )

    @cached_property
    def filing_entries(self) -> AppendTable:
        """One row per occurrence of a filing on a list page."""
        return self._appended(
            "filing_entries",
            f"{_FILING_DDL}, page_no INT, position INT, event_month DATE",
            key=[*disclosures.PAGE_KEY, "position"],
            partition_by=["event_month"],
            derived={"event_month": F.trunc("event_date", "month")},
        )

    @cached_property
    def filings(self) -> VersionedTable:
        """The latest collected version of each filing."""
        return self._versioned(
            "filings",
            f"{_FILING_DDL}, version_count BIGINT",
            key=["event_date", "disclosure_id"],
            partition_by=["event_date"],
        )

    @cached_property
    def manifests(self) -> AppendTable:
        """The files written by each collection. Loaders use this to discover pending files."""
        return self._appended(
            "manifests",
            SCHEMAS["silver_manifests"],
            key=[*MANIFEST_KEY, "silver_paths"],
            partition_by=["created_date", "source"],
            file_format="json",
        )


class MartTables(Zone):
    """The star schema. Each fact records its source silver file and load run for lineage."""

    @cached_property
    def stocks(self) -> TransactionalTable:
        return self._loaded(
            TransactionalTable,
            "dim_stock",
            f"""stock_code STRING, stock_id BIGINT, {_columns_ddl("STRING", star.STOCK_ATTRIBUTES)},
            first_load STRING, {_AUDIT_DDL}""",
            key=["stock_code"],
        )

    @cached_property
    def event_sources(self) -> TransactionalTable:
        return self._loaded(
            TransactionalTable,
            "dim_event_source",
            f"event_source_id BIGINT, {_columns_ddl('STRING', star.EventSource._fields)}, {_AUDIT_DDL}",
            key=["event_source_code"],
        )

    @cached_property
    def quotes(self) -> FactTable:
        return self._loaded(
            FactTable,
            "fact_stock_price",
            f"""stock_id BIGINT, price_at TIMESTAMP_NTZ, price_date DATE,
            current_price DECIMAL(18,2), {_PRICE_MEASURES_DDL}, {_SILVER_FILE_DDL}, {_LOAD_METADATA_DDL},
            trade_day DATE""",
            key=["stock_id", "price_at"],
            partition_by=["trade_day"],
            derived={"trade_day": F.col("price_at").cast("date")},
            lookup_by="price_at",
        )

    @cached_property
    def bars(self) -> TransactionalTable:
        return self._loaded(
            TransactionalTable,
            "fact_stock_price_daily",
            f"""stock_id BIGINT, price_date DATE, close_price DECIMAL(18,2), {_PRICE_MEASURES_DDL},
            {_SILVER_FILE_DDL}, {_LOAD_METADATA_DDL}, trade_month DATE""",
            key=["stock_id", "price_date"],
            partition_by=["trade_month"],
            derived={"trade_month": F.trunc("price_date", "month")},
        )

    @cached_property
    def events(self) -> FactTable:
        """News and filing events. Each event ID is prefixed with the code of its source.

        An ID can recur under any date, so lookups use the ``event_ids`` index.
        """
        return self._by_event_month(
            "fact_market_event",
            f"""event_id STRING, event_source_id BIGINT, stock_id BIGINT, event_scope STRING,
            event_at TIMESTAMP_NTZ, event_date DATE, event_title STRING, event_summary STRING,
            event_url STRING, source_record_id STRING, is_main_event BOOLEAN, {_SILVER_FILE_DDL},
            position INT, source_feed STRING, {_LOAD_METADATA_DDL}""",
            ["event_id", "stock_id"],
        )

    @cached_property
    def classifications(self) -> FactTable:
        return self._by_event_month(
            "fact_market_event_classification",
            f"event_id STRING, event_date DATE, {_CLASSIFICATION_DDL}, {_AUDIT_DDL}",
            ["event_id"],
        )

    @cached_property
    def event_ids(self) -> IdIndex:
        """An index of the key, date and lineage of every stored event."""
        return self._loaded(
            IdIndex,
            "event_ids",
            f"""event_id STRING, stock_id BIGINT, event_date DATE, {_SILVER_FILE_DDL}, position INT,
            bucket STRING""",
            key=["event_id", "stock_id"],
            partition_by=["bucket"],
            lookup_by="event_id",
        )

    @cached_property
    def last_prices(self) -> TransactionalTable:
        """Latest prices per stock, one row each for daily bars and quotes, updated on every load."""
        return self._loaded(
            TransactionalTable,
            "last_prices",
            """stock_id BIGINT, last_trade_at TIMESTAMP_NTZ, priced_at TIMESTAMP_NTZ,
            last_close_price DECIMAL(18,2), basis STRING""",
            key=["basis", "stock_id"],
            partition_by=["basis"],
        )

    @cached_property
    def last_quotes(self) -> VersionedTable:
        """The latest quote per stock, maintained by a streaming job."""
        return self._versioned(
            "last_quotes",
            """stock_code STRING, last_price_at TIMESTAMP_NTZ, priced_at TIMESTAMP_NTZ,
            last_price DOUBLE, change_rate DOUBLE, volume_accumulated BIGINT""",
            key=["stock_code"],
        )

    def _by_event_month(self, name: str, columns: str, key: list[str]) -> FactTable:
        month_partition = {"event_month": F.trunc("event_date", "month")}
        columns = f"{columns}, event_month DATE"
        return self._loaded(
            FactTable,
            name,
            columns,
            key=key,
            partition_by=[*month_partition],
            derived=month_partition,
        )


class Ops(Zone):
    """Operational metadata recorded by the jobs.

    Tables that grow with every file are partitioned by the date in the file name, so a run reads
    only the relevant partitions instead of scanning the full history.
    """

    @cached_property
    def ledger(self) -> TransactionalTable:
        """One entry per loaded silver file."""
        return self._loaded(
            TransactionalTable,
            "ledger",
            f"{SCHEMAS['load_ledger']}, file_day DATE",
            key=FILE_KEY,
            partition_by=["file_day"],
            derived={"file_day": extract_date(F.col("silver_path"))},
            lookup_by="silver_path",
        )

    @cached_property
    def load_reports(self) -> TransactionalTable:
        """The outcome of each file in each completed run, including rejected files."""
        return self._loaded(
            TransactionalTable,
            "load_reports",
            f"""source STRING, silver_path STRING, outcome STRING, listed_on DATE,
            listed_by STRING, list_position INT, {_LOAD_METADATA_DDL}, run_date DATE""",
            key=[*FILE_KEY, "run_id", "outcome"],
            partition_by=["run_date"],
            derived={"run_date": F.col("loaded_at").cast("date")},
            lookup_by="run_id",
        )

    @cached_property
    def holds(self) -> TransactionalTable:
        """Files blocked by the quality gate, each with the check result it is waiting for."""
        return self._loaded(
            TransactionalTable,
            "holds",
            """result_path STRING, source STRING, silver_path STRING, collection_id STRING,
            held_at TIMESTAMP_NTZ, file_day DATE""",
            key=["result_path", "silver_path"],
            partition_by=["file_day"],
            derived={"file_day": extract_date(F.col("result_path"))},
            lookup_by="result_path",
        )

    @cached_property
    def taken_files(self) -> AppendTable:
        """Files ingested from landing directories, with their outcomes and row counts."""
        return self._appended(
            "taken_files",
            """file_path STRING, origin STRING, collection_id STRING, page_no INT, run_no INT,
            taken_at TIMESTAMP_NTZ, outcome STRING, error STRING, row_count BIGINT,
            poll_day DATE""",
            key=["file_path"],
            partition_by=["poll_day"],
            derived={"poll_day": extract_date(F.col("collection_id"))},
            lookup_by="file_path",
        )

    @cached_property
    def landing_progress(self) -> VersionedTable:
        """The last ingestion run per landing directory, and the dates later runs can skip."""
        columns = "landing STRING, run_no INT, finished_days ARRAY<STRING>"
        return self._versioned("landing_progress", columns, key=["landing"])

    @cached_property
    def audit_progress(self) -> VersionedTable:
        """The completed dates that later scheduled audits can skip, per audited directory."""
        columns = "landing STRING, finished_days ARRAY<STRING>"
        return self._versioned("audit_progress", columns, key=["landing"])

    @cached_property
    def quarantine(self) -> AppendTable:
        """Responses and individual response entries that could not be processed."""
        return self._appended(
            "quarantine",
            """kind STRING, collection_id STRING, page_no INT, position INT, reason STRING,
            content STRING, quarantined_at TIMESTAMP_NTZ, poll_day DATE""",
            key=["kind", "collection_id", "page_no", "position"],
            partition_by=["poll_day", "kind"],
            derived={"poll_day": extract_date(F.col("collection_id"))},
        )

    @cached_property
    def check_results(self) -> ChangeLog:
        """Results of all quality checks run by this lake's jobs, with their change history."""
        return ChangeLog(
            self.spark,
            f"{self.root}/check_results",
            f"""{_QUALITY_RESULT_DDL}, details STRING, collection_id STRING, revision INT, file_day DATE,
            checked_date DATE""",
            key=["result_path"],
            partition_by=["file_day", "checked_date"],
            derived={
                "file_day": extract_date(F.col("result_path")),
                "checked_date": F.col("checked_at").cast("date"),
            },
            lookup_by="result_path",
        )

    @cached_property
    def current_results(self) -> VersionedTable:
        """The latest check results from externally written result files."""
        columns = f"{_QUALITY_RESULT_DDL}, is_failure BOOLEAN, write_count BIGINT"
        return self._versioned("current_results", columns, key=["result_path"])

    @cached_property
    def check_attempts(self) -> AppendTable:
        """Every readable version of a result file processed by the alert stream."""
        return self._appended(
            "check_attempts",
            """hour_start TIMESTAMP_NTZ, result_path STRING, written_at TIMESTAMP_NTZ,
            source STRING, stage STRING, status STRING, checked_at TIMESTAMP_NTZ,
            checked_date DATE""",
            key=["hour_start", "result_path", "written_at"],
            partition_by=["checked_date"],
            derived={"checked_date": F.col("hour_start").cast("date")},
        )

    @cached_property
    def quality_alerts(self) -> VersionedTable:
        """One alert per hour, source and stage with failed check attempts."""
        return self._versioned(
            "quality_alerts",
            """hour_start TIMESTAMP_NTZ, source STRING, stage STRING, attempt_count BIGINT,
            failure_count BIGINT, first_failure_at TIMESTAMP_NTZ, checked_date DATE""",
            key=["hour_start", "source", "stage"],
            partition_by=["checked_date"],
            derived={"checked_date": F.col("hour_start").cast("date")},
        )

    @cached_property
    def late_files(self) -> VersionedTable:
        """Pending files that have aged out of the scheduled runs' lookback window."""
        return self._versioned(
            "late_files",
            "source STRING, silver_path STRING, collection_id STRING, created_at TIMESTAMP_NTZ",
            key=FILE_KEY,
        )

    @cached_property
    def file_moments(self) -> AppendTable:
        """File listing and load timestamps processed by the overdue file stream."""
        return self._appended(
            "file_moments",
            f"{_FILE_TIMESTAMPS_DDL}, file_day DATE",
            key=[*FILE_KEY, "first_listed_at", "loaded_at"],
            partition_by=["file_day"],
            derived={"file_day": extract_date(F.col("silver_path"))},
        )

    @cached_property
    def overdue_files(self) -> VersionedTable:
        """Files that were loaded late or never loaded."""
        return self._versioned(
            "overdue_files",
            f"{_FILE_TIMESTAMPS_DDL}, state STRING, file_day DATE",
            key=FILE_KEY,
            partition_by=["file_day"],
            derived={"file_day": extract_date(F.col("silver_path"))},
        )
