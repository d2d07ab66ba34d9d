"""Predict the probability that an invite is accepted, or a first message answered, within a week.

Categorical features, such as agent or campaign, are target encoded as the log-odds difference
between each value's smoothed success rate and the overall rate. The encodings are stored in a table
with one row per value, so cardinality is unbounded, and unseen values encode to 0. A logistic
regression is fitted on the encoded features.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, INVITE, MESSAGE, REPLY
from reachmark.functions.times import to_day, seconds_between
from reachmark.operators.journeys import (
    first_since_touch,
    first_touches,
    last_before_touch,
    within,
)
from reachmark.operators.keyed import lookup, union_by_name
from reachmark.schemas import BOOLEAN, schema
from reachmark.sources.editions import get_current_version, publish_version
from reachmark.sources.folders import Folder
from reachmark.sources.literals import create_literal_df
from reachmark.sources.scratch import materialize

# Identifier, timestamp and label columns. Every other column of an example is a feature.
NON_FEATURE_COLUMNS = ("lead_id", "touched_at", "succeeded")

_TOUCH_FEATURES = ("campaign_sk", "agent_sk", "target_segment")

# Pseudo-count that smooths each value towards the overall rate; suits effects of about ±0.5.
_PRIOR_EXAMPLES = 20.0
_L2_PENALTY = 4.0
_MIN_PROBABILITY = 1e-6


def invite_examples(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Build an example from each lead's first invite, labelled ``succeeded`` if accepted."""
    invites = first_touches(
        fact,
        leads,
        INVITE,
        _TOUCH_FEATURES,
        [ACCEPT],
        answered_at=first_since_touch(ACCEPT),
    )
    return _build_examples(invites)


def message_examples(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Build an example from each lead's first message, labelled ``succeeded`` if it got a reply.

    Adds a feature for the hours between acceptance and the message, bucketed on a log2 scale.
    """
    time_cols = {
        "answered_at": first_since_touch(REPLY),
        "accepted_at": last_before_touch(ACCEPT),
    }
    messages = first_touches(
        fact, leads, MESSAGE, _TOUCH_FEATURES, [ACCEPT, REPLY], **time_cols
    )
    wait_band = F.floor(F.log2(1 + seconds_between("accepted_at", "touched_at") / 3600))
    return _build_examples(
        messages.withColumn("wait_band", wait_band).drop("accepted_at")
    )


def _build_examples(touches: DataFrame) -> DataFrame:
    return touches.withColumns(
        {
            "succeeded": within("answered_at"),
            "weekday": F.weekday(to_day("touched_at")),
            "time_of_day": F.floor(F.hour("touched_at") / 3),
        }
    ).drop("answered_at")


def train(examples: DataFrame, folder: Folder) -> None:
    """Train a model on the examples and publish it to ``folder``, replacing any previous version."""
    features = _feature_columns(examples)
    row_count, success_count = examples.agg(
        F.count("*"), F.count_if("succeeded")
    ).first()
    stringified = examples.select(
        "succeeded", *(F.col(name).cast("string") for name in features)
    )
    rates = materialize(
        stringified.unpivot("succeeded", features, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("examples"), F.count_if("succeeded").alias("successes"))
        .withColumn("overall", F.lit((success_count + 1) / (row_count + 2)))
    )

    # One featureless example per class keeps the model finite on single-class or empty input.
    prior = create_literal_df(
        folder.spark,
        schema(succeeded=BOOLEAN),
        {"succeeded": True},
        {"succeeded": False},
    )
    encoded = union_by_name(
        _target_encode(examples, rates, counted=True), prior
    ).fillna(0.0, features)
    regression = LogisticRegression(
        regParam=_L2_PENALTY / (row_count + 2), standardization=False, tol=1e-4
    )
    stages = [VectorAssembler(inputCols=features, outputCol="features"), regression]
    model = Pipeline(stages=stages).fit(
        encoded.withColumn("label", F.col("succeeded").cast("int"))
    )

    def save(path: str) -> None:
        model.save(f"{path}/regression")
        rates.write.parquet(f"{path}/rates")

    publish_version(folder, save)


def _feature_columns(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name not in NON_FEATURE_COLUMNS]


def _target_encode(examples: DataFrame, rates: DataFrame, counted: bool) -> DataFrame:
    """Target encode features, using leave-one-out if the examples were ``counted`` in ``rates``."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability / (1 - probability))

    overall_rate = F.col("overall")
    own_label = (F.lit(counted) & F.col("succeeded")).cast("int")
    successes = F.col("successes") - own_label + _PRIOR_EXAMPLES * overall_rate
    smoothed_rate = successes / (F.col("examples") - int(counted) + _PRIOR_EXAMPLES)
    effect = F.zeroifnull(log_odds(smoothed_rate) - log_odds(overall_rate))
    for name in _feature_columns(examples):
        feature_rates = rates.where(F.col("feature") == name).withColumnRenamed(
            "value", name
        )
        joined = lookup(
            examples.withColumn(name, F.col(name).cast("string")), feature_rates, [name]
        )
        examples = joined.withColumn(name, effect).select(examples.columns)
    return examples


def predict(examples: DataFrame, folder: Folder) -> DataFrame:
    """Predict each example's success ``probability`` with the model stored in ``folder``."""
    version_dir = get_current_version(folder)
    model = PipelineModel.load((version_dir / "regression").path)
    encoded = _target_encode(
        examples, folder.spark.read.parquet((version_dir / "rates").path), False
    )
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(encoded).select(
        *NON_FEATURE_COLUMNS, clipped.alias("probability")
    )
