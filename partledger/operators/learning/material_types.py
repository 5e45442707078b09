"""Suggest a material's type from its description."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.text import word_set
from partledger.operators.joins import join_summary
from partledger.vocabulary import MATERIAL_TYPE_LABELS

# Pseudocount that smooths each word's type distribution towards the class priors, limiting the effect of rare words.
_PRIOR_WEIGHT = 5.0


def suggest_types(materials: DataFrame, training_cutoff: date) -> DataFrame:
    """Suggest a type for every material that has a description and is outside the training set.

    A naive Bayes model is trained on the description words of materials with a valid type created before
    ``training_cutoff``. The model is a table with one row per word, joined to the words being scored, so the
    vocabulary has no size limit.
    """
    types = list(MATERIAL_TYPE_LABELS)
    has_valid_type = F.col("material_type").isin(types)
    tokenized = materials.filter(F.col("description").rlike(r"\p{L}")).select(
        "material_id",
        F.when(has_valid_type, F.col("material_type")).alias("actual_type"),
        F.coalesce(
            has_valid_type & (F.col("created_date") < training_cutoff), F.lit(False)
        ).alias("is_example"),
        word_set("description").alias("words"),
    )
    training_df = tokenized.filter("is_example")
    count_exprs = [F.count_if(F.col("actual_type") == code) for code in types]
    class_counts = training_df.agg(*count_exprs).first()
    priors = [(count + 1) / (sum(class_counts) + len(types)) for count in class_counts]

    word_weights = (
        training_df.select("actual_type", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *[
                F.log(
                    (count / prior + _PRIOR_WEIGHT) / (F.count("*") + _PRIOR_WEIGHT)
                ).alias(code)
                for code, count, prior in zip(types, count_exprs, priors)
            ]
        )
    )
    words = tokenized.filter(~F.col("is_example")).select(
        "material_id", "actual_type", F.explode("words").alias("word")
    )
    scores = F.array(
        *[
            F.zeroifnull(F.sum(code)) + math.log(prior)
            for code, prior in zip(types, priors)
        ]
    )
    weighted_words = join_summary(words, word_weights, "word", "left")
    scored = weighted_words.groupBy("material_id", "actual_type").agg(
        scores.alias("scores")
    )
    max_score = F.array_max("scores")
    return scored.select(
        "material_id",
        "actual_type",
        F.element_at(
            F.lit(types), F.array_position("scores", max_score).cast("int")
        ).alias("suggested_type"),
        (
            1
            / F.aggregate(
                "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
    )
