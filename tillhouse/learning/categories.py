"""Naive Bayes classification of products into categories, using the words in their names.

The model consists only of counts, so subtracting a product's own contribution gives an exact
leave-one-out prediction for every product in one pass. This prevents label leakage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    min_by,
    nullif,
    regexp_extract_all,
    struct,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.operators.sizing import small_tasks, estimate_task_count
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudocount, in products, used to smooth each word's distribution over categories.
SMOOTHING = 5.0
# Sentinel token appended to every name without affecting its likelihood. It adds the two largest
# categories as candidates, one of which is the fallback when no word is informative.
PRIOR_TOKEN = ""
# Beyond this many decimal places, a floating-point sum depends on summation order.
ROUNDING_DIGITS = 9


def infer_categories(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each named product's category, ``predicted_category`` and ``confidence``."""
    words = array_distinct(
        regexp_extract_all(lower("product_name"), lit(WORD_PATTERN), 0)
    )
    tokenized = drop_missing_keys(products, "product_id", "product_name").select(
        "product_id",
        "category",
        nullif("category", lit(rules.default_category)).alias("label"),
        words.alias("words"),
    )
    with small_tasks(tokenized):
        tokenized = materialize(tokenized)
    product_window = Window.partitionBy("product_id")
    scored = _score_categories(tokenized).withColumn(
        "best", F.max("score").over(product_window)
    )
    # Categories that share no word with the name are scored by their prior alone.
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("best"))
    confidence = 1 / (F.sum(exp(col("score") - col("best"))) + unscored_mass)
    sort_key = struct(-F.round("score", ROUNDING_DIGITS), "candidate")
    predictions = scored.groupBy("product_id").agg(
        min_by("candidate", sort_key).alias("predicted_category"),
        F.round(confidence, ROUNDING_DIGITS).alias("confidence"),
    )
    return tokenized.select("product_id", "category").join(
        predictions, "product_id", "left"
    )


def _score_categories(tokenized: DataFrame) -> DataFrame:
    """Compute leave-one-out log scores for each product's candidate categories.

    Common words match nearly every category, so the join output is far larger than its input. Its
    row count is computed up front to choose the partition count when repartitioning by product.
    """
    labelled = tokenized.dropna(subset="label").withColumnRenamed("label", "candidate")
    category_sizes = labelled.groupBy("candidate").agg(count("*").alias("size"))
    category_words = labelled.select("candidate", explode("words").alias("word"))
    word_counts = category_words.groupBy("word", "candidate").agg(
        count("*").alias("uses")
    )
    largest_categories = category_sizes.orderBy(desc("size"), "candidate").limit(2)
    fallback = largest_categories.withColumn("word", lit(PRIOR_TOKEN))
    model = skew_join(word_counts, category_sizes, "candidate").unionByName(
        fallback, allowMissingColumns=True
    )
    model = materialize(model)

    is_own_label = equal_null("label", "candidate").cast("int")
    num_other_labelled = labelled.count() - isnotnull("label").cast("int")
    product_words = tokenized.withColumn(
        "word", explode(array_append("words", PRIOR_TOKEN))
    )
    log_likelihood = log1p(col("uses") / (SMOOTHING * col("prior")))
    score = log("prior") + coalesce(F.sum(log_likelihood), lit(0.0))
    join_row_count = (
        product_words.groupBy("word")
        .count()
        .join(model, "word")
        .agg(F.sum("count"))
        .first()[0]
    )
    return (
        skew_join(product_words, model, "word")
        .withColumns(
            {"size": col("size") - is_own_label, "uses": col("uses") - is_own_label}
        )
        .filter("size > 0 AND uses IS DISTINCT FROM 0")
        .select(
            "product_id",
            "candidate",
            "uses",
            (col("size") / num_other_labelled).alias("prior"),
        )
        .repartition(estimate_task_count(join_row_count or 0), "product_id")
        .groupBy("product_id", "candidate", "prior")
        .agg(score.alias("score"))
    )
