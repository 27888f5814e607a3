"""Generate labelled training tokens for the secret scanner from an unlabelled corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.secret_scan import RULES
from tickmart.llm.texts import text_or_empty

# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = """
    abstract access account action adapter address application array async attribute base buffer
    build cache callback change check child class client column command config connection content
    context controller count create current data default delete directory document download element
    error event exception factory field file filter format function get group handler header helper
    image index input instance interface item job key length library list load local manager max
    message method model module name network next number object option output package page parse
    path previous process project property provider query queue read request resource response
    result server service session set size source start state status stream string system table
    test thread time type update user util value version view window worker write
"""


def build_labelled_tokens(
    docs: DataFrame, sample_documents: int = 500, random_keys: int = 2_000
) -> DataFrame:
    """Build the ``token`` and ``is_random`` training data for ``MarkovJudge.fit``.

    Negative examples are the words of about ``sample_documents`` distinct texts, sampled by hash,
    and identifiers built from them. Since identifiers are English regardless of the corpus
    language, they are also generated in every naming style from Spark's config descriptions.
    Positive examples are ``random_keys`` hashes, each in all the common key encodings. Null texts
    contribute no tokens; empty input still produces both labels.
    """
    sample_modulus = docs.count() // sample_documents + 1
    texts = docs.select(text_or_empty().alias("text"))
    sample = texts.filter(F.pmod(F.xxhash64("text"), sample_modulus) == 0).distinct()
    config_docs = docs.sparkSession.sql("SET -v").select(F.col("meaning").alias("text"))
    code_texts = config_docs.union(
        docs.sparkSession.range(1).select(F.lit(_CODE_WORDS))
    )
    identifiers = _generate_identifiers(sample, all_styles=False).union(
        _generate_identifiers(code_texts, all_styles=True)
    )
    negatives = identifiers.withColumn("is_random", F.lit(False))
    positives = _generate_random_keys(docs.sparkSession, random_keys).withColumn(
        "is_random", F.lit(True)
    )
    return negatives.union(positives)


def _generate_identifiers(texts: DataFrame, all_styles: bool) -> DataFrame:
    """Return distinct words outside rule matches, plus identifiers built from adjacent words."""
    clean_text = F.col("text")
    for rule in RULES:
        clean_text = F.regexp_replace(clean_text, rule.pattern, " ")
    words = F.regexp_extract_all(
        clean_text, F.lit(r"(?<![A-Za-z0-9])[A-Z]?[a-z]++(?![A-Z0-9])"), 0
    )
    bigrams = (
        texts.select(words.alias("word"))
        .selectExpr("word", "slice(word, 2, size(word)) AS next")
        .selectExpr("inline(arrays_zip(word, next))")
        .groupBy(F.lower("word").alias("word"))
        .agg(F.lower(F.min_by("next", F.xxhash64("word", "next"))).alias("next"))
    )
    styles = [
        F.concat("word", F.initcap("next")),
        F.concat(F.initcap("next"), F.initcap("word")),
        F.upper(F.concat_ws("_", "word", "next")),
        F.concat_ws("_", "word", "next"),
        F.format_string("__%s%s__", "word", "next"),
        F.format_string("_%s%d_%s", "word", F.pmod(F.hash("word"), 10), "next"),
        F.concat_ws("-", "word", "next"),
        F.concat_ws("/", F.lit(""), "word", "next"),
        F.concat("word", F.pmod(F.hash("word"), 100)),
        F.concat_ws("-", "word", F.pmod(F.hash("word"), 3000), "next"),
    ]
    identifier = F.get(
        F.array(*styles), F.pmod(F.xxhash64("word"), len(styles)).cast("int")
    )
    tokens = F.array("word", *(styles if all_styles else [identifier]))
    return bigrams.select(F.explode(tokens).alias("token"))


def _generate_random_keys(spark: SparkSession, count: int) -> DataFrame:
    hex_digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    stripped_base64 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    encodings += [F.upper(stripped_base64), F.lower(stripped_base64)]
    return spark.range(count).select(F.explode(F.array(*encodings)).alias("token"))
