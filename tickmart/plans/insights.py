"""Analytical queries across headlines, filings and prices."""

from pyspark.sql import DataFrame, SparkSession

from tickmart.headlines import classifier, networks
from tickmart.operators import reactions, star
from tickmart.plans.dataset import Dataset
from tickmart.sources.scratch import stage


def company_news_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each company headline to its stock's nearest quotes before and after publication."""
    data = Dataset(spark, data_dir)
    quotes = data["silver_quotes"]
    classified = data.classifier().explain(data.articles())
    mentions = stage(
        reactions.find_company_mentions(
            classified, star.extract_stocks_from_quotes(quotes)
        )
    )
    return reactions.with_surrounding_quotes(
        mentions, "published_at", star.build_quote_facts(quotes)
    )


def disclosure_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing with its stock's prior close and price changes after one and five bars."""
    data = Dataset(spark, data_dir)
    filings = star.build_filing_events(data.filings())
    bars = star.build_bar_facts(data["silver_bars"])
    return reactions.compute_price_moves(filings, bars)


def daily_driver_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline sentiment by day and market factor."""
    return reactions.daily_factor_sentiment(
        Dataset(spark, data_dir).classified_articles()
    )


def sector_news_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's daily headline sentiment and the mean price change of its stocks."""
    data = Dataset(spark, data_dir)
    return reactions.sector_sentiment_and_returns(
        classifier.with_direction(data.matched(data.articles()), data.rules()),
        star.get_first_non_null_attributes(data["silver_quotes"]),
        star.build_bar_facts(data["silver_bars"]),
    )


def mention_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the mention graph of articles, entities, factors and sectors."""
    data = Dataset(spark, data_dir)
    return networks.mention_ranks(data.matched(data.articles()), data.graph().aliases())


def company_news_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies co-mentioned in headlines."""
    data = Dataset(spark, data_dir)
    titles = classifier.with_company_terms(data.matched(data.headlines()), data.rules())
    return networks.company_groups(titles)
