"""Manually curated knowledge graph that maps aliases to market factors and sectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.sources.landed import read_numbered_csv

TASKS = ("scope", "driver", "direction")


@dataclass(frozen=True)
class KnowledgeGraph:
    """Rows from the node and edge CSV files. Later lines override earlier ones."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_csv(
        cls, spark: SparkSession, nodes_path: str, edges_path: str
    ) -> "KnowledgeGraph":
        return cls(
            read_numbered_csv(spark, nodes_path), read_numbered_csv(spark, edges_path)
        )

    def aliases(self) -> DataFrame:
        """Return one row per ``kind`` (factor or sector) and ``alias``, with its ``target``.

        ``alias_rank`` orders longer aliases first and breaks ties by ``first_line``, so remapping
        an alias changes its target but not its rank.
        """
        rank_window = Window.partitionBy("kind").orderBy(
            F.length("alias").desc(), "first_line"
        )
        return (
            self._mappings()
            .groupBy("kind", "alias")
            .agg(
                F.expr("max_by(target, line_no) AS target"),
                F.expr("min(line_no) AS first_line"),
            )
            .withColumn("alias_rank", F.row_number().over(rank_window))
        )

    def mapping_issues(self) -> DataFrame:
        """Return the mappings that need review, each with the first ``issue`` that applies."""
        alias_window = Window.partitionBy("kind", "alias")
        window_columns = {
            "final_target": F.max_by("target", "line_no").over(alias_window),
            "last_line": F.max("line_no").over(alias_window),
        }
        issue_sql = """CASE WHEN target <> final_target THEN 'overridden'
                        WHEN line_no < last_line THEN 'repeated'
                        WHEN lacks_node THEN 'missing_node' END AS issue"""
        mappings = self._mappings().withColumns(window_columns)
        checked = mappings.selectExpr(
            "line_no", "kind", "alias", "target", "final_target", issue_sql
        )
        return checked.filter("issue IS NOT NULL")

    def labelled_articles(self) -> DataFrame:
        """Return the article nodes with ``node_id``, ``title`` and a manual label for each task."""
        latest_label_exprs = [
            f"""max_by(regexp_replace(dst_id, '(?s)^.*?::', ''), line_no)
                FILTER (WHERE relation = 'has_{task}') AS label_{task}"""
            for task in TASKS
        ]
        labels = self.edges.groupBy(F.col("src_id").alias("node_id")).agg(
            *map(F.expr, latest_label_exprs)
        )
        articles = self._current_nodes().filter("node_type = 'article'")
        return articles.selectExpr("node_id", "label AS title").join(
            labels, "node_id", "left"
        )

    def _mappings(self) -> DataFrame:
        labels = self._current_nodes()
        return (
            self.edges.filter("relation IN ('maps_to_factor', 'maps_to_sector')")
            .join(
                labels.selectExpr("node_id AS src_id", "label AS src_label"),
                "src_id",
                "left",
            )
            .join(
                labels.selectExpr("node_id AS dst_id", "label AS dst_label"),
                "dst_id",
                "left",
            )
            .selectExpr(
                "line_no",
                "substring_index(relation, '_', -1) AS kind",
                "coalesce(src_label, replace(src_id, 'ENTITY::')) AS alias",
                "coalesce(dst_label, replace(dst_id, upper(kind) || '::')) AS target",
                "src_label IS NULL OR dst_label IS NULL AS lacks_node",
            )
            .filter("alias <> ''")
        )

    def _current_nodes(self) -> DataFrame:
        return self.nodes.groupBy("node_id").agg(
            F.expr("max_by(label, line_no) AS label"),
            F.expr("max_by(node_type, line_no) AS node_type"),
        )
