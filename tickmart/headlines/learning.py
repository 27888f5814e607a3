"""Headline classifier trained on editors' labels, as an alternative to the rule-based one."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.binding import constant
from tickmart.functions.text import tokens
from tickmart.operators.association import compute_association_scores
from tickmart.operators.rows import null_safe_join
from tickmart.sources.scratch import stage, staging

# Chosen by cross-validation on editors' labels: lower-scoring features only add noise.
MIN_FEATURE_SCORE = 5.0

_BIAS_FEATURE = "title"
# Korean appends one-syllable particles, so also extract stems and endings without the last syllable.
_FEATURES_SQL = f"""array_distinct(concat(
    array('{_BIAS_FEATURE}', 'kinds:' || array_join(sort_array(array_distinct(hits.kind)), '+')),
    transform(words, word -> 'word:' || word),
    flatten(transform(filter(words, word -> length(word) > 2), word -> array(
        'word:' || left(word, length(word) - 1),
        'ending:' || right(word, 2),
        'ending:' || left(right(word, 3), 2)))),
    flatten(transform(hits, hit -> array(
        'kind:' || hit.kind, hit.kind || ':' || hit.target, 'alias:' || hit.alias)))))"""


@dataclass(frozen=True)
class TitleModel:
    """Multinomial logistic regression on the words, word endings and alias hits of a title.

    Training and scoring require ``standardized_title`` and ``hits``. The selected features
    (``cues``) are not capped: they stay in a DataFrame and are hashed into a fixed-size vector.
    """

    cues: DataFrame
    stages: PipelineModel

    @classmethod
    def train(
        cls,
        matched: DataFrame,
        label_col: str,
        max_iter: int = 20,
        num_features: int = 1 << 15,
    ) -> "TitleModel":
        """Train a model to predict ``label_col``, using all rows where it is not null."""
        labelled = _with_features(matched.filter(F.col(label_col).isNotNull()))
        with staging() as stage_temp:
            examples = stage_temp(
                labelled.select("cues", F.col(label_col).alias("answer"))
            )
            class_counts = dict(examples.groupBy("answer").count().collect())
            if not class_counts:
                raise ValueError(f"{label_col} must have one or more different values")
            classes = sorted(class_counts)
            vocabulary = stage(_select_informative_features(examples))
            hashing_tf = HashingTF(
                numFeatures=num_features, inputCol="telling", outputCol="features"
            )
            regression = LogisticRegression(
                family="multinomial",
                maxIter=max_iter,
                regParam=1 / sum(class_counts.values()),
                standardization=False,
            )
            index = (
                F.array_position(constant(classes, "array<string>"), F.col("answer"))
                - 1
            )
            training = stage_temp(
                _with_informative_features(examples, vocabulary).select(
                    "telling", index.alias("label")
                )
            )
            model = regression.fit(hashing_tf.transform(training))
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=classes
        )
        return cls(vocabulary, PipelineModel([hashing_tf, model, decoder]))

    @classmethod
    def load(cls, path: str) -> "TitleModel":
        vocabulary = SparkSession.active().read.parquet(f"{path}/cues")
        return cls(vocabulary, PipelineModel.load(f"{path}/stages"))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.cues.write.parquet(f"{path}/cues")
        self.stages.save(f"{path}/stages")

    def predict(self, matched: DataFrame) -> DataFrame:
        """Add ``predicted``, which is always one of the labels seen in training."""
        featurized = _with_informative_features(_with_features(matched), self.cues)
        return self.stages.transform(featurized).select(*matched.columns, "predicted")


def _with_features(matched: DataFrame) -> DataFrame:
    tokenized = matched.withColumn("words", tokens(F.lower("standardized_title")))
    return tokenized.withColumn("cues", F.expr(_FEATURES_SQL))


def _select_informative_features(examples: DataFrame) -> DataFrame:
    """Select the features associated with the label, plus the bias feature shared by all titles."""
    pairs = examples.select(F.explode("cues").alias("cue"), "answer")
    return (
        compute_association_scores(pairs, "cue", "answer")
        .groupBy("cue")
        .agg(F.max(F.abs("score")).alias("score"), F.sum("together").alias("titles"))
        .filter(
            f"score >= {MIN_FEATURE_SCORE} AND titles >= 2 OR cue = '{_BIAS_FEATURE}'"
        )
        .select("cue")
    )


def _with_informative_features(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``telling``: the row's features found in ``vocabulary``. Equal titles share a join key."""
    keyed = df.withColumn("cue_set", F.md5(F.to_json("cues")))
    exploded = keyed.select("cue_set", F.explode("cues").alias("cue")).join(
        vocabulary, "cue", "left_semi"
    )
    feature_sets = exploded.groupBy("cue_set").agg(
        F.collect_set("cue").alias("telling")
    )
    return null_safe_join(keyed, feature_sets, ["cue_set"])
