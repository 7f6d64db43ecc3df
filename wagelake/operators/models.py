"""Learned views of the salary dataset: salary prediction and experience-level imputation.

Both are Spark ML pipelines, trained and applied on executors.  Categorical
columns are hashed into one sparse vector (``FeatureHasher``), so there is no
vocabulary of titles or locations to collect on the driver however many
distinct values the data holds; a missing value is a category of its own,
since scraped rows lack most columns.  The estimators optimize with
distributed L-BFGS, one ``treeAggregate`` pass per iteration, so training
never brings rows to the driver.
Many rows share their predictors.  They are grouped first, and each group is
learned with its number of rows as weight and scored once, so the passes of
the optimizer read groups instead of rows.
Scraped rows carry only a title, a free-text location and a literally parsed
salary.  So each labelled row is learned twice: as it is, and with the fields
hidden that a scraped row lacks.
Titles are matched after light normalization (lower case, collapsed white
space) so that spelling variants share a category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.functions.text import collapse_whitespace
from wagelake.sources.tables import land

PREDICTORS = ["job_title", "experience_level", "employment_type", "remote_ratio", "company_size",
              "company_location"]


def title_key(c: Column | str) -> Column:
    """Lower-cased title with white-space runs collapsed, the category the models use."""
    return F.lower(collapse_whitespace(c))


#: Category of a missing value.
MISSING = "<missing>"


def _categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    out = df
    for c in columns:
        out = out.withColumn(f"_{c}", F.coalesce(F.col(c).cast("string"), F.lit(MISSING)))
    return out


# Width of the hashed feature vector; collisions among a few thousand frequent values are rare.
HASHED_FEATURES = 1 << 18


def _category_columns(columns: list[str]) -> list[str]:
    return [f"_{c}" for c in columns]


def _hasher(columns: list[str]) -> FeatureHasher:
    cols = _category_columns(columns)
    return FeatureHasher(inputCols=cols, categoricalCols=cols, outputCol="_features", numFeatures=HASHED_FEATURES)


def as_if_scraped(typed: DataFrame, hide: list[str]) -> DataFrame:
    """The rows with the columns ``hide`` set to NULL."""
    return typed.withColumns({c: F.lit(None).cast(typed.schema[c].dataType) for c in hide})


def _with_hidden_copies(groups: DataFrame, hide: list[str]) -> DataFrame:
    return groups.unionByName(groups.withColumns({c: F.lit(MISSING) for c in _category_columns(hide)}))


def _score(model: PipelineModel, features: DataFrame, columns: list[str], output: str, where: Column | None = None) -> DataFrame:
    """``features`` with the model's ``output``, worked out once for all rows that are equal in ``columns``.

    Predictors that only rows outside ``where`` have may stay without output.
    """
    wanted = features if where is None else features.where(where)
    scored = land(model.transform(wanted.select(*columns).distinct()).select(*columns, output), "model-scores")
    return features.join(scored, columns, "left")


def salary_features(typed: DataFrame) -> DataFrame:
    """Categorical predictors of US-dollar salary, with the title as its normalized key.

    A location that is no country code, as scraped rows have, counts as missing.
    """
    country = F.when(F.col("company_location").rlike("^[A-Z]{2}$"), F.col("company_location"))
    known = typed.withColumns({"_title": title_key("job_title"), "company_location": country})
    return _categorical(known, ["_title"] + PREDICTORS[1:])


def train_salary_model(typed: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit a ridge regression of log US-dollar salary on the one-hot predictors.

    Trained on rows with a positive ``salary_in_usd``; the log target keeps
    the few huge salaries from dominating the squared loss.  Rows with equal
    predictors are learned as two points that keep their number, mean and
    variance, which are all that the squared loss takes from them.
    """
    cats = ["_title"] + PREDICTORS[1:]
    labelled = salary_features(typed).where(F.col("salary_in_usd") > 0).withColumn(
        "_label", F.log(F.col("salary_in_usd").cast("double"))
    )
    groups = labelled.groupBy(*_category_columns(cats)).agg(
        F.count("_label").alias("_rows"), F.avg("_label").alias("_mean"), F.stddev_pop("_label").alias("_spread"))
    points = groups.select(*_category_columns(cats), (F.col("_rows") / 2).alias("_weight"), F.explode(
        F.array(F.col("_mean") - F.col("_spread"), F.col("_mean") + F.col("_spread"))).alias("_label"))
    stages = [
        _hasher(cats),
        LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_log_pred", weightCol="_weight",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(_with_hidden_copies(land(points, "salary-groups"), PREDICTORS[1:]))


def predict_salary(model: PipelineModel, typed: DataFrame) -> DataFrame:
    """The rows with ``predicted_salary_in_usd`` added."""
    features = salary_features(typed.withColumn("_location", F.col("company_location")))
    scored = _score(model, features, _category_columns(["_title"] + PREDICTORS[1:]), "_log_pred")
    given = [F.col("_location").alias(c) if c == "company_location" else c for c in typed.columns]
    return scored.select(*given, F.exp("_log_pred").alias("predicted_salary_in_usd"))


def salary_model_error(model: PipelineModel, held_out: DataFrame) -> float:
    """Root mean squared error of log salary on held-out labelled rows."""
    scored = model.transform(
        salary_features(held_out).where(F.col("salary_in_usd") > 0).withColumn(
            "_label", F.log(F.col("salary_in_usd").cast("double"))
        )
    )
    return RegressionEvaluator(labelCol="_label", predictionCol="_log_pred", metricName="rmse").evaluate(scored)


def score_unlabelled_salaries(typed: DataFrame, seed: int = 7) -> DataFrame:
    """Train on rows that have a US-dollar salary and score the rows that lack it.

    Scraped rows are the ones without ``salary_in_usd``; each gets a predicted
    US-dollar salary from its title, location and whatever else it carries.
    """
    model = train_salary_model(typed.where(F.col("salary_in_usd").isNotNull()))
    return predict_salary(model, typed.where(F.col("salary_in_usd").isNull()))


# Experience-level imputation.

#: Yearly US-dollar salaries outside these bounds come from misread text (``80``, fused ranges) and are not used.
PLAUSIBLE_USD = (5_000, 2_000_000)


def with_usd_salary(typed: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``usd_salary``: the US-dollar salary, else the salary at its currency's mean rate in ``history``.

    NULL where neither is known or the value is no plausible yearly salary.
    """
    rates = history.where("salary > 0 AND salary_in_usd > 0").groupBy("salary_currency").agg(
        (F.sum(F.col("salary_in_usd").cast("double")) / F.sum(F.col("salary").cast("double"))).alias("_rate"))
    usd = F.coalesce(F.col("salary_in_usd").cast("double"), F.col("salary") * F.col("_rate"))
    # One row per currency: joined without moving the rows, most of which share a few currencies.
    return typed.join(F.broadcast(rates), "salary_currency", "left").select(
        *typed.columns, F.when(usd.between(*PLAUSIBLE_USD), usd).alias("usd_salary"))


def level_features(priced: DataFrame, bands: int = 12) -> DataFrame:
    """Title key and a log-scale band of ``usd_salary`` (``bands`` per factor of ten) as predictors of the level."""
    band = F.floor(F.log10("usd_salary") * F.lit(bands))
    return _categorical(
        priced.withColumn("_title", title_key("job_title")).withColumn("_band", band.cast("int")),
        ["_title", "_band"],
    )


def train_level_model(priced: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit a multinomial logistic regression of experience level on title and salary band.

    The rows come from ``with_usd_salary``.  Those with equal predictors and
    level are learned as one, weighted by their number.
    """
    cats = ["_title", "_band"]
    labelled = level_features(priced.where("experience_level IS NOT NULL"))
    groups = labelled.groupBy("experience_level", *_category_columns(cats)).agg(F.count("*").alias("_weight"))
    stages = [
        StringIndexer(inputCol="experience_level", outputCol="_level_i", stringOrderType="alphabetAsc"),
        _hasher(cats),
        LogisticRegression(featuresCol="_features", labelCol="_level_i", predictionCol="_level_p",
                           weightCol="_weight", family="multinomial", regParam=reg_param, maxIter=max_iter),
    ]
    model = Pipeline(stages=stages).fit(_with_hidden_copies(land(groups, "level-groups"), ["_band"]))
    labels = model.stages[0].labels
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="_level_p", outputCol="_level_label", labels=labels)
    ])


def level_accuracy(model: PipelineModel, held_out: DataFrame) -> float:
    """Share of held-out labelled rows whose level the model predicts."""
    scored = model.transform(level_features(held_out.where(F.col("experience_level").isNotNull())))
    return MulticlassClassificationEvaluator(labelCol="_level_i", predictionCol="_level_p",
                                             metricName="accuracy").evaluate(scored)


def impute_experience_level(typed: DataFrame) -> DataFrame:
    """Every row, with a NULL experience level filled by the model and flagged as imputed."""
    priced = with_usd_salary(typed, typed)
    indexer, *learned = train_level_model(priced).stages
    missing = F.col("experience_level").isNull()
    scored = _score(PipelineModel(stages=learned), level_features(priced), _category_columns(["_title", "_band"]), "_level_label", missing)
    return scored.select(
        *[F.when(missing, F.col("_level_label")).otherwise(F.col(c)).alias(c) if c == "experience_level"
          else F.col(c) for c in typed.columns],
        missing.alias("experience_level_imputed"),
    )
