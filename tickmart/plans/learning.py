"""Title models trained on editor labels, and suggestions for extending the knowledge graph."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.headlines import vocabulary
from tickmart.headlines.learning import TitleModel
from tickmart.plans.dataset import Dataset
from tickmart.sources.scratch import new_scratch_path, stage


def learn_title_direction(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train and save a model, then predict the direction of every silver and graph article."""
    return _train_and_predict(Dataset(spark, data_dir), "label_direction", model_dir)


def learn_title_scope(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train and save a model, then predict the impact scope of every silver and graph article."""
    return _train_and_predict(Dataset(spark, data_dir), "label_scope", model_dir)


def learn_title_driver(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train and save a model, then predict the driving factor of every silver and graph article."""
    return _train_and_predict(Dataset(spark, data_dir), "label_driver", model_dir)


def approx_unmapped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that occur in at least 1% of the headlines with no alias match."""
    data = Dataset(spark, data_dir)
    return vocabulary.frequent_unmapped_terms(data.matched(data.headlines()))


def suggest_graph_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate aliases for each factor and sector by word co-occurrence."""
    data = Dataset(spark, data_dir)
    return vocabulary.suggest_aliases(data.matched(data.headlines()))


def _train_and_predict(data: Dataset, label_col: str, model_dir: str) -> DataFrame:
    """Train on silver only and score all articles, holding out the graph's labels as a test set."""
    label_expr = f"{label_col} AS expected"
    silver = data.articles().selectExpr(
        "'silver' AS origin", "article_id AS record_id", label_expr, "title"
    )
    graph = (
        data.graph()
        .labelled_articles()
        .selectExpr("'graph'", "node_id", label_expr, "title")
    )
    titles = stage(data.matched(silver.union(graph)).drop("title"))
    model = TitleModel.train(titles.filter("origin = 'silver'"), "expected")
    model.save(model_dir or new_scratch_path(data.spark, "model"))
    return model.predict(titles).select("origin", "record_id", "expected", "predicted")
