"""Predict a product's department from the words in its name.

The model is a weighted naive Bayes classifier. Each word is weighted by the probability that two
products containing it share a department, so brands, sizes and adjectives that occur everywhere get
low weights. The model consists only of counts, so subtracting a product's own label gives exact
leave-one-out predictions for all products in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.words import distinct_words
from stocktide.operators.joins import join_dimension, deduplicate_by_key
from stocktide.sources.scratch import materialize, materialize_with_metrics

# Sentinel token appended to every name. Its counts equal the department sizes, which gives the class prior.
_ANY_NAME = ""


def predict_departments(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Return the known department and the leave-one-out prediction for each product with a non-null name."""
    tokenized, metrics = materialize_with_metrics(
        _tokenize_product_names(departments, products),
        "product-words",
        labelled=F.count("known_department_id"),
    )
    words = tokenized.selectExpr(
        "product_id", "known_department_id", "explode(words) AS word"
    )
    word_counts = materialize(_count_words_by_department(words), "word-counts")
    # Every product needs the same prior row, so use a scalar subquery to avoid a skewed join on a single key.
    is_prior = F.col("word") == _ANY_NAME
    prior = (
        word_counts.filter(is_prior)
        .select(F.struct("with_word", "agreeing_pairs", "uses"))
        .scalar()
    )
    with_prior = (
        words.filter(is_prior)
        .withColumn("prior", prior)
        .select(*words.columns, "prior.*")
    )
    scores = (
        _compute_leave_one_out_scores(
            join_dimension(words.filter(~is_prior), word_counts, "word").unionByName(
                with_prior
            ),
            metrics["labelled"],
        )
        .groupBy("product_id", "department_id")
        .agg(F.expr("round(sum(evidence), 9) AS score"))
    )
    predictions = (
        scores.withColumn("best", F.expr("max(score) OVER (PARTITION BY product_id)"))
        .groupBy("product_id")
        .agg(
            F.expr(
                "min(department_id) FILTER (WHERE score = best) AS predicted_department_id"
            ),
            F.expr("1 / sum(exp(score - best)) AS confidence"),
        )
    )
    return tokenized.drop("words").join(predictions, "product_id", "left")


def _tokenize_product_names(departments: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per named product with its ``words`` and its department, if that exists in ``departments``."""
    known_departments = departments.selectExpr(
        "department_id", "department_id AS known_department_id"
    ).distinct()
    labelled_products = join_dimension(
        products, known_departments, "department_id", "left"
    )
    words = F.array_append(distinct_words("product_name"), _ANY_NAME)
    return (
        deduplicate_by_key(
            labelled_products, "product_id", "product_name", "known_department_id"
        )
        .filter("product_name IS NOT NULL")
        .select("product_id", "known_department_id", words.alias("words"))
    )


def _count_words_by_department(words: DataFrame) -> DataFrame:
    """Count labelled products per word, in total and by department. There are few departments, so rows stay small."""
    counts = (
        words.filter("known_department_id IS NOT NULL")
        .groupBy("word", F.expr("known_department_id AS department_id"))
        .agg(F.expr("count(*) AS in_department"))
    )
    department_sizes = counts.filter(F.col("word") == _ANY_NAME).selectExpr(
        "department_id", "in_department AS department_size"
    )
    department_entry = F.struct(
        "department_id", F.struct("in_department", "department_size")
    )
    return (
        join_dimension(counts, department_sizes, "department_id")
        .groupBy("word")
        .agg(
            F.expr("sum(in_department) AS with_word"),
            F.expr(
                "sum(CAST(in_department AS DECIMAL(18, 0)) * (in_department - 1)) AS agreeing_pairs"
            ),
            F.map_from_entries(F.collect_list(department_entry)).alias("uses"),
        )
    )


def _compute_leave_one_out_scores(words: DataFrame, num_labelled: int) -> DataFrame:
    """Compute each word's contribution to a product's department scores, excluding the product's own label."""
    has_label = "nvl2(known_department_id, 1, 0)"
    is_own_department = "IF(department_id <=> known_department_id, 1, 0)"
    leave_one_out_stats = words.selectExpr(
        "product_id",
        "known_department_id",
        "word",
        f"CAST(with_word - {has_label} AS DOUBLE) AS others",
        "agreeing_pairs - 2 * coalesce(uses[known_department_id].in_department - 1, 0) AS agreeing_pairs",
        "explode(uses) AS (department_id, use)",
    ).selectExpr(
        "product_id",
        "department_id",
        "word",
        "(agreeing_pairs + 1) / (others * (others - 1) + 2) AS decisiveness",
        f"use.in_department - {is_own_department} AS in_department",
        f"try_divide(use.department_size - {is_own_department}, {num_labelled} - {has_label}) AS prior",
    )
    evidence = f"IF(word = '{_ANY_NAME}', ln(prior), decisiveness * log1p(in_department / prior)) AS evidence"
    return leave_one_out_stats.filter("in_department > 0").selectExpr(
        "product_id", "department_id", evidence
    )
