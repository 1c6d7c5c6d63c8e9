"""A decision list classifier (Yarowsky, 1994) that predicts a category from a name.

The model stores each word's most likely category and a reliability score, and classifies a name by its most
reliable word. The model is a table with one row per word, so there is no limit on the number of words or
categories, and a word that occurs in every category costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.text import words
from areascope.operators.skew import skew_join

# Pseudocount added to every word's total, to down-weight words that occur only once or twice.
SMOOTHING = 4
# Added to every training name, so its row holds the most frequent category: the fallback when no word is known.
_PRIOR_TOKEN = ""


def train(examples: DataFrame, name_col: str, label_col: str) -> DataFrame:
    """Train the model and return it as a table of `word`, `category` and `reliability`."""
    tokens = examples.select(
        F.explode(F.array_append(_words(name_col), _PRIOR_TOKEN)).alias("word"),
        label_col,
    )
    top_label = F.min(
        F.struct((-F.col("count")).alias("fewer"), F.col(label_col).alias("category"))
    )
    reliability = -top_label["fewer"] / (F.sum("count") + SMOOTHING)
    counts = tokens.groupBy("word", label_col).count()
    return counts.groupBy("word").agg(
        top_label["category"].alias("category"), reliability.alias("reliability")
    )


def predict(df: DataFrame, key: str, name_col: str, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, which is null only if the model is empty. Rows must be unique by `key`."""
    matched = skew_join(
        df.select(key, F.explode(_words(name_col)).alias("word")),
        model,
        ["word"],
        spread_by=key,
    )
    best_category = F.min(F.struct(-F.col("reliability"), "category"))["category"]
    predictions = df.join(
        matched.groupBy(key).agg(best_category.alias("predicted_category")), key, "left"
    )
    fallback_category = (
        model.filter(F.col("word") == _PRIOR_TOKEN).select(F.max("category")).scalar()
    )
    return predictions.withColumn(
        "predicted_category", F.coalesce("predicted_category", fallback_category)
    )


def _words(name_col: str) -> Column:
    return F.array_distinct(words(F.lower(name_col)))
