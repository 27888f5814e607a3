"""Graph analysis of entity mentions and company co-occurrence in headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.graphs import connected_components, pagerank
from tickmart.operators.rows import null_safe_join
from tickmart.sources.scratch import stage


def mention_ranks(matched_articles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Run PageRank over articles, the aliases they mention, and those aliases' targets.

    Articles that mention the same aliases are collapsed into one node, so the iterations run on
    distinct alias sets. Individual articles are processed only before and after the iterations.
    """
    articles = stage(
        matched_articles.filter("size(hits) > 0").selectExpr(
            "article_id",
            "sort_array(array_distinct(hits.alias)) AS mentioned",
            "'article:' || sha2(to_json(mentioned), 224) AS node",
        )
    )
    mentions = (
        articles.groupBy("node", "mentioned")
        .agg(F.count("*").alias("copies"))
        .selectExpr("node", "copies", "explode(mentioned) AS alias")
    )
    mappings = aliases.selectExpr(
        "kind || ':' || target AS node", "1L AS copies", "alias"
    )
    edges = (
        mentions.unionByName(mappings)
        .withColumn("entity", F.expr("'entity:' || alias"))
        .selectExpr(
            "stack(2, node, entity, copies, entity, node, 1L) AS (node, neighbour, copies)"
        )
    )
    ranks = pagerank(edges).withColumn("node_type", F.substring_index("node", ":", 1))
    graph_ranks = ranks.filter("node_type <> 'article'").selectExpr(
        "*", "substr(node, length(node_type) + 2) AS name"
    )
    article_ranks = null_safe_join(
        articles.selectExpr("node", "article_id AS name"), ranks, ["node"]
    )
    return graph_ranks.unionByName(article_ranks).select(
        "node_type", "name", "degree", "score"
    )


def company_groups(titles: DataFrame) -> DataFrame:
    """Group ``company_terms`` into connected components by co-occurrence in headlines.

    Each term is linked to its title's minimum term, which connects them without generating all pairs.
    """
    mentions = stage(
        titles.selectExpr(
            "article_id",
            "array_min(company_terms) AS lead_term",
            "explode(company_terms) AS node",
        )
    )
    components = connected_components(
        mentions.selectExpr("node AS a", "lead_term AS b")
    )
    terms = stage(
        mentions.groupBy("node")
        .agg(F.count_distinct("article_id").alias("article_count"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS company_term",
            "coalesce(root, node) AS group_term",
            "article_count",
        )
    )
    group_sizes = terms.groupBy("group_term").agg(F.count("*").alias("group_size"))
    joined = null_safe_join(terms, group_sizes, ["group_term"])
    return joined.select("company_term", "group_term", "group_size", "article_count")
