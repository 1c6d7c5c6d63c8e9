"""Ridge regression on category shares, fitted with MLlib and stored as a table of weights."""

from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal, create_literal_df
from areascope.operators.kmeans import MAX_MODEL_WEIGHTS
from areascope.operators.mixes import explode_mixes
from areascope.runtime import collect_bounded


def fit_ridge(mixes: DataFrame, target_col: str, penalty: float = 1.0) -> DataFrame:
    """Fit a `weight` per `category`, minimising the squared errors plus `penalty` times the squared weights.

    The row with a null category is the intercept, which is not penalised. It is null if `mixes` is empty.
    """
    num_rows, intercept, stddev = mixes.agg(
        F.count("*"), F.avg(target_col), F.stddev_pop(target_col)
    ).first()
    vocabulary = explode_mixes(mixes).select("category").distinct()
    categories = sorted(
        row.category
        for row in collect_bounded(
            vocabulary, MAX_MODEL_WEIGHTS, "categories in the model"
        )
    )
    weights = [0.0] * len(categories)
    if categories and stddev:
        # Rescale the penalty, because MLlib averages the errors and scales the target by its standard deviation.
        ridge = LinearRegression(
            labelCol=target_col,
            regParam=penalty * stddev / num_rows,
            standardization=False,
        )
        model = ridge.fit(
            _with_features(mixes, categories).select("features", target_col)
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    rows = [(None, intercept), *zip(categories, weights)]
    return create_literal_df(mixes.sparkSession, rows, "category string, weight double")


def prediction(model: DataFrame) -> Column:
    """Return a `fit_ridge` model's prediction for each row's mix. Unseen categories have weight 0."""
    weights = dict(
        collect_bounded(
            model.select("category", "weight"),
            MAX_MODEL_WEIGHTS + 1,
            "weights in the model",
        )
    )
    intercept = F.lit(weights.pop(None)).cast("double")
    weight_map = nested_literal(weights, "map<string, double>")
    terms = F.zip_with(
        "categories",
        "shares",
        lambda category, share: share * F.coalesce(weight_map[category], F.lit(0.0)),
    )
    return F.aggregate(terms, intercept, lambda acc, term: acc + term)


def _with_features(mixes: DataFrame, categories: list[str]) -> DataFrame:
    """Add the shares as a sparse MLlib vector."""
    venues_sql = "flatten(zip_with(categories, counts, (category, venues) -> array_repeat(category, int(venues))))"
    expanded = mixes.selectExpr(
        "*", f"{venues_sql} AS _venues", "1 / item_count AS _scale"
    )
    count_vectors = CountVectorizerModel.from_vocabulary(
        categories, "_venues", "_counts"
    ).transform(expanded)
    return Interaction(inputCols=["_counts", "_scale"], outputCol="features").transform(
        count_vectors
    )
