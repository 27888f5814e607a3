"""Load silver files into the mart with exactly-once semantics.

Every run type selects its files from the manifests and processes them as a single batch: insert
new rows, verify each file against the mart, write the load report, and finally mark the files as
loaded in the ledger. The load is atomic: an interrupted run is invisible to both readers and later
runs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    ceil_time,
    days_between,
    to_seoul_time,
    timestamp_ntz_lit,
    within_lookback,
)
from tickmart.headlines.classifier import TitleClassifier
from tickmart.jobs.journal import (
    NEWS_JOB,
    QUOTES_JOB,
    RUN_COLUMNS,
    with_admission_status,
    with_run_metadata,
)
from tickmart.jobs.mart import EVENT_TIMELINE, PRICE_TIMELINE, Mart
from tickmart.operators import checks, feeds, ledger, star
from tickmart.operators.rows import (
    semi_join,
    first_per_key,
    null_safe_join,
    bloom_prefilter,
    without,
)
from tickmart.sources.lake import Lake, read_partitions_for_files
from tickmart.sources.scratch import ZSTD_WRITE_OPTIONS, staged, staging
from tickmart.sources.tables import KeyedTable

SCHEDULED_JOB = "scheduled_load"
RECOVERY_JOB = "recovery_load"
STREAM_JOB = "stream_load"
RELEASE_JOB = "release_load"
RECOVERY_FILE_LIMIT = 100


class Loader(ABC):
    """Base loader for one source. Reads the lake's silver rows and manifests unless overridden.

    Missing mart and ledger tables are created by the first run that has rows for them.
    Each file is recorded in ``lake.ops.load_reports`` with one of these outcomes:

    - ``inserted``: its row is in the mart; marked as loaded.
    - ``superseded``: its key was loaded from another file; marked as loaded.
    - ``rejected``: it has no usable row; remains pending.
    - ``missing``: its key was not found in the mart after the insert; remains pending.
    - ``held``: it has no passing silver check result; remains pending and is recorded in
      ``lake.ops.holds`` for ``release``. Only applies with ``only_passed``.

    ``classifier`` is applied to articles that were stored unclassified. The ``before_marking`` hook
    is called after a run's facts are written; if it raises, the run fails.
    """

    source: str
    fact_key: Sequence[str]
    poll_order: Sequence[str]
    view: str
    silver_check: checks.Check
    checking_job: str

    def __init__(
        self,
        lake: Lake,
        silver: DataFrame | None = None,
        manifests: DataFrame | None = None,
        classifier: TitleClassifier = TitleClassifier(),
        before_marking: Callable[[], None] = lambda: None,
        only_passed: bool = False,
    ):
        self.lake = lake
        self.mart = Mart(lake)
        self._silver = silver
        self._manifests = manifests
        self._classifier = classifier
        self._before_marking = before_marking
        self._only_passed = only_passed

    def run_scheduled(self, run_at: datetime) -> bool:
        """Load files listed in the lookback window. Returns False if no run is due that minute."""
        run_at = to_seoul_time(run_at)
        schedule = ledger.SCHEDULES[self.source]
        if run_at.minute % schedule.every_minutes:
            return False
        lookback = schedule.lookback_minutes
        created_at = F.col("created_at")
        manifests = self._listed(
            days_between(run_at - timedelta(minutes=lookback), run_at)
        )
        recent = manifests.filter(
            within_lookback(created_at, timestamp_ntz_lit(run_at), lookback)
        )
        with self._unmarked(recent) as pending:
            self._load(
                with_run_metadata(pending, SCHEDULED_JOB, run_at), star.FILE_ORDER
            )
        return True

    def catch_up(self, until: datetime | None = None) -> None:
        """Backfill runs in one pass, up to ``until`` if given, attributing each file to its run."""
        run_at = ceil_time(
            F.col("first_listed_at"), ledger.SCHEDULES[self.source].every_minutes
        )
        with self._unmarked(self._listed()) as pending:
            due = (
                pending.filter(run_at <= timestamp_ntz_lit(until)) if until else pending
            )
            self._load(
                with_run_metadata(due, SCHEDULED_JOB, run_at),
                ["loaded_at", *star.FILE_ORDER],
            )

    def recover(
        self,
        start: date | None = None,
        end: date | None = None,
        max_files: int | None = RECOVERY_FILE_LIMIT,
        order: Sequence[str] = ledger.LISTING_ORDER,
    ) -> None:
        """Load the earliest ``max_files`` pending files listed from ``start`` to ``end``.

        None means unbounded. Among files with the same key, the first in ``order`` is used.
        """
        if start and end and end < start:
            raise ValueError(f"the range ends on {end}, before it starts on {start}")
        day = F.col("created_date")
        in_range = self._listed().filter(day.between(start or day, end or day))
        needs_full_scan = not (start or end) and self.lake.ops.ledger.exists()
        find_pending = self._backlog if needs_full_scan else self._unmarked
        with find_pending(in_range) as pending:
            if max_files is not None:
                pending = pending.orderBy(*ledger.LISTING_ORDER).limit(
                    max(max_files, 0)
                )
            self._load(with_run_metadata(pending, RECOVERY_JOB), order)

    def take_listed(self, manifests: DataFrame, order: Sequence[str]) -> None:
        """Load the pending files in the given manifests, which may arrive out of order.

        The first row per key in ``order`` is kept, replacing an existing row if necessary.
        """
        with self._published_load():
            self._take(
                manifests.filter(F.col("source") == self.source), STREAM_JOB, order
            )

    def release(self, results: DataFrame | None = None) -> None:
        """Load held files that have since passed their check, optionally limited to ``results``.

        Each replaces any row loaded from a later poll while it was held, so the mart ends up as if
        it had passed immediately. With ``results``, only the matching holds partitions are read.
        """
        holds = self.lake.ops.holds
        # Take the lock first, so a file being held by a concurrent load cannot miss its release.
        with self._published_load(), staging() as materialize:
            if not holds.exists():
                return
            held = holds.read()
            if results is not None:
                passed = materialize(
                    checks.filter_passed(results).select("result_path").distinct()
                )
                held = semi_join(holds.near(passed), passed, ["result_path"])
            source_holds = materialize(held.filter(F.col("source") == self.source))
            admitted = materialize(
                self._with_admission(source_holds).filter("is_admitted")
            )
            if not admitted.isEmpty():
                self._take(_holds_to_manifests(admitted), RELEASE_JOB, self.poll_order)

    def restore(self, ledger_entries: DataFrame) -> None:
        """Restore the lake to the state recorded in an existing ledger."""
        source_entries = ledger_entries.filter(F.col("source") == self.source)
        first_entries = first_per_key(source_entries, ["silver_path"], RUN_COLUMNS)
        with self.lake.loading(), staged(
            first_entries, **ZSTD_WRITE_OPTIONS
        ) as loaded_files:
            df = null_safe_join(
                self._usable(loaded_files),
                loaded_files.drop("source"),
                ["silver_path"],
                "inner",
            )
            self._insert(df, star.FILE_ORDER, displace_by=())
            self.lake.ops.ledger.insert_absent(loaded_files)
        self.mart.refresh()

    @property
    @abstractmethod
    def _silver_tables(self) -> tuple[KeyedTable, KeyedTable]:
        """The preferred silver table, and the fallback table that contains every file."""

    @abstractmethod
    def _insert(
        self, df: DataFrame, order: Sequence[str], displace_by: Sequence[str]
    ) -> None:
        """Insert the first row for each key not yet in the mart; see ``Mart.add_quotes``."""

    @abstractmethod
    def _origins(self, keys: DataFrame) -> DataFrame:
        """Return the key and ``silver_path`` of a superset of the facts matching ``keys``."""

    def _take_rewritten(
        self, manifests: DataFrame, pending: DataFrame, order: Sequence[str]
    ) -> None:
        """Reload already loaded files whose row has changed. No-op for quotes, which are immutable."""

    def _listed(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return this source's manifests. ``days`` is a partition pruning hint, not a filter."""
        manifests = self._manifests
        if manifests is None:
            manifests = self.lake.silver.manifests.read(days)
        return manifests.filter(F.col("source") == self.source)

    @contextmanager
    def _published_load(self) -> Iterator[None]:
        with self.lake.loading():
            yield
        self.mart.publish(self.view)

    @contextmanager
    def _unmarked(self, manifests: DataFrame) -> Iterator[DataFrame]:
        """Open a load, yield the listed files missing from the ledger, and publish on success."""
        listed_files = ledger.get_listed_files(manifests)
        with self._published_load(), self.lake.ops.ledger.admitted(
            listed_files
        ) as pending:
            yield pending

    @contextmanager
    def _backlog(self, manifests: DataFrame) -> Iterator[DataFrame]:
        """Like ``_unmarked``, but for all dates, where no ledger partition can be pruned.

        The join reuses the shuffle that deduplicates the files, and neither side has a hot key.
        """
        with self._published_load():
            ledger_entries = self.lake.ops.ledger.read().filter(
                F.col("source") == self.source
            )
            unloaded_files = ledger.get_listed_files(manifests).join(
                ledger_entries, list(ledger.FILE_KEY), "left_anti"
            )
            with staged(unloaded_files, **ZSTD_WRITE_OPTIONS) as pending:
                yield pending

    def _take(self, manifests: DataFrame, job: str, order: Sequence[str]) -> None:
        with self.lake.ops.ledger.admitted(
            ledger.get_listed_files(manifests)
        ) as pending:
            self._take_rewritten(manifests, pending, order)
            self._load(with_run_metadata(pending, job), order, displace_by=order)

    def _rows(self, silver_files: DataFrame) -> DataFrame:
        """Left join each file to its usable silver row, flagging matches with ``is_usable``.

        The join reuses the deduplication shuffle, which also eliminates hot keys.
        """
        candidates = bloom_prefilter(
            self._usable(silver_files), silver_files, ["silver_path"]
        )
        deduplicated = first_per_key(candidates, ["silver_path"], ["processed_at"])
        usable = deduplicated.withColumn("is_usable", F.lit(True))
        return silver_files.drop("source").join(usable, "silver_path", "left")

    def _usable(self, silver_files: DataFrame) -> DataFrame:
        """Return a superset of the files' silver rows, excluding rows with a null key column."""
        silver = (
            self._own_silver(silver_files) if self._silver is None else self._silver
        )
        return silver.dropna(subset=list(self.fact_key)).drop(*star.SILVER_ONLY_COLUMNS)

    def _own_silver(self, silver_files: DataFrame) -> DataFrame:
        preferred, fallback = self._silver_tables
        if not preferred.exists():
            return read_partitions_for_files(fallback, silver_files).unionByName(
                preferred.read(), True
            )
        preferred_rows = semi_join(
            read_partitions_for_files(preferred, silver_files),
            silver_files,
            ["silver_path"],
        )
        unmatched_files = without(silver_files, preferred_rows, ["silver_path"])
        fallback_rows = semi_join(
            read_partitions_for_files(fallback, unmatched_files),
            unmatched_files,
            ["silver_path"],
        )
        return preferred_rows.unionByName(fallback_rows, allowMissingColumns=True)

    def _with_admission(self, batch: DataFrame) -> DataFrame:
        return with_admission_status(
            self.lake, batch, self.silver_check, self.checking_job
        )

    def _gated(
        self, batch: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add ``is_admitted`` to each staged file and record held files in the holds table."""
        if not self._only_passed:
            return batch.withColumn("is_admitted", F.lit(True))
        flagged = materialize(self._with_admission(batch))
        held = flagged.filter("is_usable AND NOT is_admitted")
        if not held.isEmpty():
            hold_columns = {"source": F.lit(self.source), "held_at": F.col("loaded_at")}
            self.lake.ops.holds.insert_absent(held.withColumns(hold_columns))
        return flagged.drop("result_path")

    def _load(
        self,
        silver_files: DataFrame,
        order: Sequence[str],
        displace_by: Sequence[str] = (),
    ) -> None:
        if silver_files.isEmpty():
            return
        unused_columns = {"first_listed_at", "listed_at"}.difference(order)
        with staging(**ZSTD_WRITE_OPTIONS) as materialize:
            batch = self._gated(
                materialize(self._rows(silver_files.drop(*unused_columns))), materialize
            )
            self._insert(batch.filter("is_usable AND is_admitted"), order, displace_by)
            self._before_marking()
            report = materialize(self._verify(batch))
            self.lake.ops.load_reports.insert_absent(report)
            self.lake.ops.ledger.append(
                report.filter("outcome IN ('inserted', 'superseded')")
            )

    def _verify(self, batch: DataFrame) -> DataFrame:
        """Determine each file's load outcome by looking up its key in the mart."""
        keys = batch.filter("is_usable").select(*self.fact_key)
        origins = self._origins(keys).selectExpr(
            *self.fact_key, "silver_path AS origin"
        )
        joined = null_safe_join(
            batch, bloom_prefilter(origins, keys, self.fact_key), self.fact_key
        )
        return joined.selectExpr(
            f"'{self.source}' AS source",
            "silver_path",
            """CASE WHEN is_usable IS NULL THEN 'rejected'
                    WHEN NOT is_admitted THEN 'held'
                    WHEN origin IS NULL THEN 'missing'
                    WHEN origin = silver_path THEN 'inserted'
                    ELSE 'superseded' END AS outcome""",
            *ledger.LISTING_ORDER,
            *RUN_COLUMNS,
        )


class QuoteLoader(Loader):
    source = ledger.QUOTES_SOURCE
    fact_key = star.QUOTE_KEY
    poll_order = star.COLLECTION_ORDER
    view = PRICE_TIMELINE
    silver_check = checks.SILVER_QUOTE
    checking_job = QUOTES_JOB

    @property
    def _silver_tables(self) -> tuple[KeyedTable, KeyedTable]:
        return self.lake.silver.compacted_quotes, self.lake.silver.quotes

    def _insert(
        self, df: DataFrame, order: Sequence[str], displace_by: Sequence[str]
    ) -> None:
        self.mart.add_quotes(df, order, displace_by)

    def _origins(self, keys: DataFrame) -> DataFrame:
        return self.lake.mart.quotes.near(keys).join(
            self.lake.mart.stocks.read(), "stock_id"
        )


class NewsLoader(Loader):
    source = ledger.NEWS
    fact_key = ("article_id",)
    poll_order = feeds.OBSERVATION_ORDER
    view = EVENT_TIMELINE
    silver_check = checks.SILVER_POLL
    checking_job = NEWS_JOB

    @property
    def _silver_tables(self) -> tuple[KeyedTable, KeyedTable]:
        return self.lake.silver.first_sightings, self.lake.silver.articles

    def _insert(
        self, df: DataFrame, order: Sequence[str], displace_by: Sequence[str]
    ) -> None:
        articles = star.deduplicate_articles(df, order)
        if "standardized_title" not in articles.columns:
            articles = self._classifier.classify(articles)
        self.mart.add_news(articles, displace_by)

    def _origins(self, keys: DataFrame) -> DataFrame:
        stored = self.mart.stored_news(keys)
        return stored.withColumn("article_id", star.NEWS_SOURCE.record_id("event_id"))

    def _take_rewritten(
        self, manifests: DataFrame, pending: DataFrame, order: Sequence[str]
    ) -> None:
        """Reload already loaded files whose earliest observation is from a late-arriving poll."""
        if not (
            self.lake.silver.first_sightings.exists() and self.lake.mart.events.exists()
        ):
            return
        listings = (
            ledger.get_file_listings(manifests)
            .select("silver_path", "collection_id")
            .distinct()
        )
        with staging() as materialize:
            loaded_files = materialize(without(listings, pending, ["silver_path"]))
            first_observations = read_partitions_for_files(
                self.lake.silver.first_sightings, loaded_files
            )
            late_arrivals = materialize(
                with_run_metadata(
                    semi_join(first_observations, loaded_files, loaded_files.columns),
                    STREAM_JOB,
                )
            )
            if not late_arrivals.isEmpty():
                flagged = self._gated(
                    late_arrivals.withColumn("is_usable", F.lit(True)), materialize
                )
                self._insert(flagged.filter("is_admitted"), order, displace_by=order)


def _holds_to_manifests(holds: DataFrame) -> DataFrame:
    """Build a single-file manifest for each held file, using ``held_at`` as its creation time."""
    return holds.selectExpr(
        "source",
        "collection_id",
        "held_at AS created_at",
        "date(held_at) AS created_date",
        "array(silver_path) AS silver_paths",
    )


def get_loader_class(source: str) -> type[Loader]:
    """Return the loader class for a source name, as used in the manifests and the ledger."""
    loaders = {loader.source: loader for loader in (QuoteLoader, NewsLoader)}
    if source not in loaders:
        raise ValueError(f"unknown source {source!r}: choose from {', '.join(loaders)}")
    return loaders[source]


def count_outcomes(reports: DataFrame, *group_by: str) -> DataFrame:
    """Count reported files by outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
        for outcome in ("inserted", "superseded", "rejected")
    ]
    return reports.groupBy(*group_by).agg(F.count("*").alias("file_count"), *counts)
