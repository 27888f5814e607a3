"""Star schema storage: idempotent inserts and the serving views built on its tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import timestamp_ntz_lit
from tickmart.headlines.classifier import (
    CLASSIFICATION_COLUMNS,
    PREDICTION_COLUMNS,
    TitleClassifier,
)
from tickmart.jobs.journal import with_run_metadata
from tickmart.jobs.stock_list import LastPrices, expanding_partition_windows
from tickmart.operators import star
from tickmart.operators.checks import QualityError
from tickmart.operators.sequences import with_row_number
from tickmart.sources.lake import Lake, MartTables
from tickmart.sources.scratch import stage, staged
from tickmart.sources.serving_schema import ServingSchema, View

PRICE_TIMELINE = "v_stock_price_timeline"
DAILY_PRICES = "v_stock_price_daily"
EVENT_TIMELINE = "v_stock_event_timeline"
VIEWS = (PRICE_TIMELINE, DAILY_PRICES, EVENT_TIMELINE)


class Mart:
    """Reads and writes a lake's data mart. Tables are created on first write.

    The ``add_`` methods expect rows from ``with_run_metadata`` and update their tables atomically.
    Call them within ``lake.loading()``, which locks out other writers and commits them as one load.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.tables = tables = lake.mart
        self._views = _views(tables)
        self._schema = ServingSchema(lake.spark, lake.schema, lake.loads, self._views)
        self._last_prices = {
            PRICE_TIMELINE: LastPrices(
                tables.last_prices,
                "intraday",
                tables.quotes,
                "price_at",
                "current_price",
            ),
            DAILY_PRICES: LastPrices(
                tables.last_prices, "daily", tables.bars, "price_date", "close_price"
            ),
        }

    def add_stocks(self, stocks: DataFrame) -> None:
        """Insert new stocks, assigning consecutive surrogate keys in stock code order."""
        existing = self.tables.stocks.read()
        with staged(stocks.join(existing, "stock_code", "left_anti")) as new_stocks:
            if new_stocks.isEmpty():
                return
            numbered = with_row_number(
                new_stocks, [], ["stock_code"], F.left("stock_code", F.lit(3)), "place"
            )
            max_id = existing.agg(F.expr("coalesce(max(stock_id), 0)")).scalar()
            new_rows = numbered.withColumns(
                {"stock_id": max_id + F.col("place")} | _audit_timestamps()
            )
            self.tables.stocks.replace(existing.unionByName(new_rows.drop("place")))

    def add_quotes(
        self,
        quotes: DataFrame,
        order: Sequence[str] = star.FILE_ORDER,
        displace_by: Sequence[str] = (),
    ) -> None:
        """Insert the first quote, by ``order``, for each stock and timestamp not yet in the mart.

        Streamed files can arrive out of order. With ``displace_by``, a quote also replaces an
        existing one if it sorts earlier on those columns.
        """
        with self.lake.loads.running():
            self.add_stocks(star.extract_stocks_from_quotes(quotes, order))
            facts = self._with_stock_id(star.build_quote_facts(quotes, order))
            written = self.tables.quotes.insert_first(facts, displace_by)
            self._last_prices[PRICE_TIMELINE].absorb(
                written, may_displace=bool(displace_by)
            )

    def add_bars(self, bars: DataFrame, order: Sequence[str] = star.BAR_ORDER) -> None:
        """Insert the first bar with a close price for each stock and date not yet in the mart."""
        with self.lake.loads.running():
            self.add_stocks(star.extract_stocks_from_bars(bars, order))
            facts = self._with_stock_id(star.build_bar_facts(bars, order))
            self._last_prices[DAILY_PRICES].absorb(
                self.tables.bars.insert_absent(facts)
            )

    def add_news(self, articles: DataFrame, displace_by: Sequence[str] = ()) -> None:
        """Insert deduplicated, classified articles not yet in the mart; see ``add_quotes``."""
        events = star.build_news_events(articles).withColumn(
            "stock_id", F.lit(None).cast("bigint")
        )
        if "position" not in events.columns:
            events = events.withColumn("position", F.lit(None).cast("int"))
        self._add_events(events, star.NEWS_SOURCE, displace_by)

    def stored_news(self, articles: DataFrame) -> DataFrame:
        """Return a superset of the event index entries for the given ``article_id`` values."""
        ids = articles.select(star.NEWS_SOURCE.event_id("article_id").alias("event_id"))
        return self.tables.event_ids.near(ids)

    def add_filings(self, filings: DataFrame) -> None:
        """Insert the first entry for each filing and stock not yet in the mart."""
        with self.lake.loads.running():
            self.add_stocks(star.extract_stocks_from_filings(filings))
            events = self._with_stock_id(star.build_filing_events(filings)).selectExpr(
                "*", "string(NULL) AS silver_path", "loaded_at AS processed_at"
            )
            self._add_events(events, star.FILINGS_SOURCE)

    def build(
        self,
        quotes: DataFrame,
        bars: DataFrame,
        articles: DataFrame,
        filings: DataFrame,
    ) -> None:
        """Load full silver tables, bypassing manifests and the ledger, then validate and publish."""
        with self.lake.loading():
            self.add_quotes(with_run_metadata(quotes, "rebuild"))
            self.add_bars(with_run_metadata(bars, "rebuild"))
            self.add_news(with_run_metadata(articles, "rebuild"))
            self.add_filings(with_run_metadata(filings, "rebuild"))
            self.require_known_ids()
        self.publish(*VIEWS)

    def fill_stock_attributes(self, quotes: DataFrame) -> None:
        """Backfill null attributes of existing stocks from quotes, and insert any new stocks."""
        with self.lake.loading(), staged(
            star.get_first_non_null_attributes(quotes)
        ) as attributes:
            filled = star.fill_missing_attributes(self.tables.stocks.read(), attributes)
            self.tables.stocks.upsert(
                filled.withColumn("updated_at", timestamp_ntz_lit())
            )
            self.add_stocks(attributes.withColumn("first_load", F.lit("quotes")))
        self.refresh()

    def reclassify(self, classifier: TitleClassifier) -> DataFrame:
        """Reclassify all stored titles and upsert only the rows whose predictions change.

        Silver is updated first so that files loaded later also carry the new predictions. Returns
        the changed mart rows, with their previous predictions in the ``old`` struct.
        """
        table = self.tables.classifications
        for silver in (self.lake.silver.articles, self.lake.silver.first_sightings):
            if silver.exists():
                with self.lake.collecting("news"):
                    silver.upsert(_reclassify_rows(silver.read(), classifier))
        with self.lake.loading():
            changes = stage(_reclassify_rows(table.read(), classifier))
            table.upsert(changes.withColumn("updated_at", timestamp_ntz_lit()))
        self.refresh()
        return changes

    def view_name(self, view: str) -> str:
        """Return the view's fully qualified Spark SQL name."""
        return self._schema.full(view)

    def publish(self, *views: str, take_over: bool = False) -> None:
        """Publish the views to all sessions sharing the catalog, as of the last committed load.

        No data is loaded or copied, and previously published views are refreshed too. If the schema
        serves another lake, this is a no-op unless ``take_over`` is set.
        """
        with self.lake.publishing():
            if self._schema.serves_another_lake():
                if not take_over:
                    return
                self._schema.clear()
            self._schema.publish(views)

    def refresh(self) -> None:
        """Refresh all currently published views; see ``publish``."""
        self.publish()

    def forget_superseded(self) -> None:
        """Remove catalog entries for directories that no view references anymore."""
        with self.lake.loading(), self.lake.publishing():
            self._schema.forget_superseded()

    def read(self, view: str) -> DataFrame:
        """Read the published view, falling back to joining its tables, which may be empty.

        A published view is refreshed first, since a job using another catalog may have added data.
        """
        if view in self._schema.published():
            self.refresh()
            return self.lake.spark.table(self.view_name(view))
        return self.from_tables(view)

    def has(self, view: str) -> bool:
        """Return whether the view's fact table has been loaded."""
        return self._views[view].tables["facts"].exists()

    def stock_list(self, view: str) -> DataFrame:
        """Return one row per stock with its last trade date and last known price in a price view."""
        trade_date = "date(last_trade_at)" if view == DAILY_PRICES else "last_trade_at"
        last_prices = (
            self._last_prices[view].read().join(self.tables.stocks.read(), "stock_id")
        )
        return last_prices.selectExpr(
            "stock_code",
            "stock_name",
            f"{trade_date} AS last_trade_date",
            "last_close_price",
        )

    def newest_quotes(self, count: int, stock_code: str | None = None) -> DataFrame:
        """Return a superset of the latest ``count`` intraday rows, minimizing partitions read."""
        for days in expanding_partition_windows(self.tables.quotes):
            quotes = star.filter_by_stock(
                self.from_tables(PRICE_TIMELINE, days), stock_code
            )
            if len(quotes.select("stock_id").take(count)) == count:
                break
        return quotes

    def from_tables(self, view: str, partitions: Sequence | None = None) -> DataFrame:
        """Run a view's query without the catalog, optionally limited to some fact partitions."""
        sql, tables = self._views[view]
        with self.lake.loads.running():
            dfs = {
                name: table.read(partitions if name == "facts" else None)
                for name, table in tables.items()
            }
        return self.lake.spark.sql(sql, **dfs)

    def require_known_ids(self) -> None:
        """Check referential integrity, raising ``QualityError`` on orphaned stock or source ids."""
        tables = self.tables
        fact_ids = [
            _select_ids(facts.read(), "stock_id")
            for facts in (tables.quotes, tables.bars, tables.events)
        ]
        fact_ids.append(_select_ids(tables.events.read(), "event_source_id"))
        dimension_ids = _select_ids(tables.stocks.read(), "stock_id").union(
            _select_ids(tables.event_sources.read(), "event_source_id")
        )
        orphaned_ids = (
            reduce(DataFrame.union, fact_ids).distinct().subtract(dimension_ids).take(5)
        )
        if orphaned_ids:
            examples = ", ".join(f"{row.name} {row.id}" for row in orphaned_ids)
            raise QualityError(
                f"facts refer to ids that no dimension has, such as {examples}"
            )

    def summary(self) -> DataFrame:
        """Return the row count, distinct stock count and date range of each star schema table."""
        tables = self.tables
        null_stock = "bigint(NULL)"
        null_date = "date(NULL)"
        table_specs = [
            (tables.stocks, "stock_id", null_date),
            (tables.event_sources, null_stock, null_date),
            (tables.quotes, "stock_id", "price_date"),
            (tables.bars, "stock_id", "price_date"),
            (tables.events, "stock_id", "event_date"),
            (tables.classifications, null_stock, null_date),
        ]
        summaries = [
            table.read().selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {stock_expr}) AS stock_count",
                f"min({date_expr}) AS first_date",
                f"max({date_expr}) AS last_date",
            )
            for table, stock_expr, date_expr in table_specs
        ]
        return reduce(DataFrame.union, summaries)

    def _add_events(
        self,
        events: DataFrame,
        source: star.EventSource,
        displace_by: Sequence[str] = (),
    ) -> None:
        """Insert events, deduplicating against the index only, then index the facts as read back."""
        tables, index = self.tables, self.tables.event_ids
        with self.lake.loads.running(), index.admitted(
            events, displace_by
        ) as new_events:
            replacements = new_events.filter("displaces")
            if displace_by and not replacements.isEmpty():
                with staged(index.matching(replacements)) as superseded:
                    for table in (tables.events, tables.classifications, index):
                        table.withdraw(superseded)
            if source == star.NEWS_SOURCE:
                tables.classifications.append(
                    new_events.withColumns(_audit_timestamps())
                )
            facts = new_events.withColumn(
                "event_source_id", F.lit(self._source_id(source))
            )
            index.append(tables.events.append(facts))

    def _with_stock_id(self, df: DataFrame) -> DataFrame:
        ids = self.tables.stocks.read().select("stock_code", "stock_id")
        return df.join(ids, "stock_code", "left")

    def _source_id(self, source: star.EventSource) -> int:
        """Get or create the source's id. The dimension has one row per source defined in code."""
        existing = self.tables.event_sources.read()
        ids = {row.event_source_code: row.event_source_id for row in existing.collect()}
        if source.event_source_code in ids:
            return ids[source.event_source_code]
        new_id = max(ids.values(), default=0) + 1
        columns = (
            {"event_source_id": F.lit(new_id)} | source.columns() | _audit_timestamps()
        )
        row = self.lake.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
        self.tables.event_sources.replace(existing.unionByName(row))
        return new_id


def _views(tables: MartTables) -> dict[str, View]:
    stocks_sql = "(SELECT stock_id, stock_code, stock_name FROM {stocks})"
    classifications_sql = (
        f"(SELECT event_id, {', '.join(CLASSIFICATION_COLUMNS)} FROM {{verdicts}})"
    )
    prices_sql = f"SELECT * FROM {{facts}} JOIN {stocks_sql} USING (stock_id)"
    events_sql = f"""SELECT * FROM {{facts}}
        JOIN (SELECT * EXCEPT (created_at, updated_at) FROM {{sources}}) USING (event_source_id)
        LEFT JOIN {stocks_sql} USING (stock_id)
        LEFT JOIN {classifications_sql} USING (event_id)"""
    event_dimensions = {
        "sources": tables.event_sources,
        "verdicts": tables.classifications,
    }
    return {
        PRICE_TIMELINE: View(
            prices_sql, {"facts": tables.quotes, "stocks": tables.stocks}
        ),
        DAILY_PRICES: View(prices_sql, {"facts": tables.bars, "stocks": tables.stocks}),
        EVENT_TIMELINE: View(
            events_sql,
            {"facts": tables.events, "stocks": tables.stocks} | event_dimensions,
        ),
    }


def _reclassify_rows(df: DataFrame, classifier: TitleClassifier) -> DataFrame:
    predictions = F.struct(*PREDICTION_COLUMNS)
    reclassified = classifier.explain_standardized(df.withColumn("old", predictions))
    # Filter with explode to prevent predicate pushdown into the classifier.
    old_if_changed = F.explode(F.when(F.col("old") != predictions, F.array("old")))
    return reclassified.select(*df.columns, old_if_changed.alias("old"))


def _audit_timestamps() -> dict[str, Column]:
    return dict.fromkeys(("created_at", "updated_at"), timestamp_ntz_lit())


def _select_ids(df: DataFrame, column: str) -> DataFrame:
    return df.filter(f"{column} IS NOT NULL").selectExpr(
        f"'{column}' AS name", f"{column} AS id"
    )
