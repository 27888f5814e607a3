"""Queries for each step of the rule-based classifier and for its evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.headlines import classifier
from tickmart.headlines.matching import explode_hits
from tickmart.headlines.titles import with_standardized_title
from tickmart.plans.dataset import Dataset


def standardize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode escapes, collapse whitespace and strip the publisher signature in each headline."""
    return with_standardized_title(
        Dataset(spark, data_dir)["silver_articles"]
    ).selectExpr(
        "silver_path",
        "standardized_title",
        "NOT standardized_title <=> title AS is_changed",
    )


def graph_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's aliases with their factor or sector, ranked longest first."""
    return Dataset(spark, data_dir).graph().aliases().drop("first_line")


def graph_mapping_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alias mappings that are overridden, duplicated or reference a missing node."""
    return Dataset(spark, data_dir).graph().mapping_issues()


def match_title_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alias matched in each headline."""
    data = Dataset(spark, data_dir)
    return explode_hits(data.matched(data.headlines()), "silver_path")


def extract_company_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company names from each headline by suffix matching."""
    data = Dataset(spark, data_dir)
    return (
        classifier.with_company_terms(data.matched(data.headlines()), data.rules())
        .selectExpr(
            "silver_path", "posexplode_outer(company_terms) AS (index, company_term)"
        )
        .filter("index IS NOT NULL")
        .selectExpr("silver_path", "company_term", "index + 1 AS term_no")
    )


def classify_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each headline's impact scope as company, sector or market, with evidence."""
    data = Dataset(spark, data_dir)
    rules = data.rules()
    titles = classifier.with_company_terms(data.matched(data.headlines()), rules)
    classified = classifier.with_scope(titles, rules)
    return classified.select("silver_path", "impact_scope", "scope_evidence")


def classify_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each headline by its driving market factor, with evidence."""
    data = Dataset(spark, data_dir)
    classified = classifier.with_factor(data.matched(data.headlines()))
    return classified.select("silver_path", "driver_category", "driver_evidence")


def classify_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each headline as positive, negative, mixed or neutral, with evidence."""
    data = Dataset(spark, data_dir)
    titles = with_standardized_title(data.headlines())
    classified = classifier.with_direction(titles, data.rules())
    return classified.select("silver_path", "impact_direction", "direction_evidence")


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full classification of each headline."""
    data = Dataset(spark, data_dir)
    classified = data.classifier().classify(data.headlines())
    return classified.select(
        "silver_path", "article_id", *classifier.CLASSIFICATION_COLUMNS
    )


def evaluate_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for the rules against editor labels and manual graph labels."""
    data = Dataset(spark, data_dir)
    silver = data.headlines().withColumn("origin", F.lit("silver"))
    graph = data.graph().labelled_articles().withColumn("origin", F.lit("graph"))
    labelled = silver.unionByName(graph, allowMissingColumns=True).dropna(
        how="all", subset=["label_scope", "label_driver", "label_direction"]
    )
    return classifier.confusion_counts(data.classifier().classify(labelled))
