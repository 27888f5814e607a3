from datetime import date
from pathlib import Path

from tests.made_up import make_article, make_df, make_manifest, values
from tickmart.jobs.load import NewsLoader
from tickmart.sources.id_index import IdIndex


def make_index(lake, **bucket_options) -> IdIndex:
    table_args = f"{lake.root}/ids", "id STRING, bucket STRING", ["id"], ["bucket"]
    return IdIndex(
        lake.spark, *table_args, lookup_by="id", loads=lake.loads, **bucket_options
    )


def ids(spark, start: int, stop: int):
    return spark.range(start, stop, numPartitions=1).selectExpr("string(id) AS id")


def test_lookup_file_count_stays_bounded_as_history_grows(spark, lake):
    index = make_index(lake, least_buckets=4)
    file_counts = []
    with lake.loading():
        for start in range(0, 1000, 50):
            index.append(ids(spark, start, start + 50))
            file_counts.append(len(index.read().inputFiles()))
    assert max(file_counts) == max(file_counts[:3]) == 4 * index.folders_per_bucket
    lookup_df = index.near(ids(spark, 7, 8))
    assert len({Path(path).parent.name for path in lookup_df.inputFiles()}) == 1
    assert values(index.absent(ids(spark, 0, 1002)), "id") == ["1000", "1001"]


def test_bucket_count_scales_with_id_count(spark, lake):
    index = make_index(lake, rows_per_bucket=20, least_buckets=1)
    index.append(ids(spark, 0, 30))
    index.append(ids(spark, 30, 150))
    assert index.bucket_count() == 2
    index.withdraw(ids(spark, 3, 4))
    index.resize()
    assert index.bucket_count() == len(index.partitions()) == 8
    assert values(index.absent(ids(spark, 0, 151)), "id") == ["150", "3"]


def test_news_load_does_not_scan_existing_events_or_classifications(spark, lake):
    def load(*rows):
        manifest = make_manifest(
            "m", "10:00", [row["silver_path"] for row in rows], "news_rss"
        )
        silver_df = make_df(spark, "silver_articles", list(rows))
        NewsLoader(
            lake, silver_df, make_df(spark, "silver_manifests", [manifest])
        ).recover()

    load(make_article("old", "1", published_date=date(2024, 1, 5)))
    for path in Path(lake.root).glob("mart/fact_market_event*/**/part-*"):
        path.write_text("damage made up for the test")
    load(make_article("again", "1"), make_article("new", "2"))
    assert values(lake.ops.load_reports.read(), "silver_path", "outcome") == [
        ("again", "superseded"),
        ("new", "inserted"),
        ("old", "inserted"),
    ]
