"""Access to a directory of input tables and the derived DataFrames shared across queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickmart.headlines.classifier import TitleClassifier
from tickmart.headlines.graph import KnowledgeGraph
from tickmart.headlines.matching import AliasMatcher
from tickmart.headlines.rules import TitleRules
from tickmart.headlines.titles import Publisher, with_standardized_title
from tickmart.operators import disclosures, star
from tickmart.operators.rows import ensure_min_partitions
from tickmart.sources import files
from tickmart.sources.inputs import read_input, stream_input
from tickmart.sources.lake import Lake
from tickmart.sources.scratch import new_scratch_path

# Fixed dates used by the named queries. The underlying jobs accept arbitrary dates.
RUN_AT = datetime(2025, 3, 31, 15, 30)
RECOVERY_START = date(2025, 3, 25)
SECOND_LOAD_FROM = datetime(2025, 3, 25, 12)
HISTORY_START = date(2024, 1, 1)

_JSON_TEXT_TABLES = ("broker_payloads", "quality_files")


@dataclass(frozen=True)
class Dataset:
    """Input tables in a directory. Set ``graph_csv`` to read the graph from node and edge CSVs."""

    spark: SparkSession
    folder: str
    graph_csv: Sequence[str] | None = None
    publisher: Publisher = Publisher()

    def __getitem__(self, table: str) -> DataFrame:
        df = read_input(self.spark, self.folder, table)
        return ensure_min_partitions(df) if table in _JSON_TEXT_TABLES else df

    def stream(self, table: str) -> DataFrame:
        return stream_input(self.spark, self.folder, table)

    def has(self, table: str) -> bool:
        return bool(files.glob(self.spark, f"{self.folder}/{table}.parquet"))

    def new_lake(self, stock_folders: bool = False, schema: str | None = None) -> Lake:
        """Create an empty lake in scratch space. Its views use a new schema unless one is given."""
        root = new_scratch_path(self.spark, "lake")
        return Lake(
            self.spark, root, stock_folders, schema=schema or f"serving_{root[-12:]}"
        )

    def graph(self) -> KnowledgeGraph:
        if self.graph_csv:
            return KnowledgeGraph.from_csv(self.spark, *self.graph_csv)
        return KnowledgeGraph(self["graph_nodes"], self["graph_edges"])

    def rules(self) -> TitleRules:
        return TitleRules.from_table(self["title_rules"])

    def matcher(self) -> AliasMatcher:
        return AliasMatcher(self.graph().aliases())

    def classifier(self) -> TitleClassifier:
        return TitleClassifier(self.matcher(), self.rules(), self.publisher)

    def matched(self, df: DataFrame) -> DataFrame:
        """Add the standardized title and its alias matches to each row."""
        return self.matcher().with_hits(with_standardized_title(df, self.publisher))

    def headlines(self) -> DataFrame:
        """Return all silver articles, repartitioned as needed for parallel title processing."""
        return ensure_min_partitions(self["silver_articles"])

    def articles(self) -> DataFrame:
        """Return silver articles deduplicated across feeds and dates."""
        return star.deduplicate_articles(self["silver_articles"])

    def classified_articles(self) -> DataFrame:
        return self.classifier().classify(self.articles())

    def silver(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Return the quotes, bars, articles and filings used to build a mart."""
        return (
            self["silver_quotes"],
            self["silver_bars"],
            self["silver_articles"],
            self.filings(),
        )

    def filings(self) -> DataFrame:
        return disclosures.filings(self["disclosure_pages"])

    def events(self) -> DataFrame:
        return star.build_all_events(self.classified_articles(), self.filings())
