"""Feature preparation for the churn models and the customer segmentation.

Everything learned (category indexes, scaling factors) is fitted with
Spark ML estimators on the training rows only and then applied to every
row, so test customers are encoded exactly as unseen customers would be.
The fitted ``PipelineModel`` is kept for scoring new customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.customers import ACTIVITY_KEYS

# Numeric churn features, in vector order.
CHURN_NUMERIC_FEATURES = (
    "total_transactions",
    "avg_transaction_amount",
    "total_purchase_amount",
    "recency_days",
    "unique_products_purchased",
    "unique_categories",
)
# Categorical churn features, one-hot encoded after the numeric ones, in this order.
CHURN_CATEGORICAL_FEATURES = ("customer_type", "city")
# Segmentation features, in vector order.
SEGMENT_FEATURES = (
    "avg_purchase_amount",
    "purchase_frequency",
    "avg_purchase_quantity",
    "category_diversity",
)


# Category keys carry this prefix: Spark ML cannot name a category by the empty
# string, and a common prefix keeps the value order (and so the tie-breaking).
_KEY_PREFIX = "="


def _key(c: str) -> str:
    return f"{c}_key"


def _index(c: str) -> str:
    return f"{c}_index"


def _onehot(c: str) -> str:
    return f"{c}_onehot"


@dataclass
class ChurnFeatures:
    """A fitted churn feature preparation and the customer rows it prepared.

    ``rows`` has every input column plus ``features`` (assembled) and
    ``scaled_features`` (divided by the training standard deviations).
    """

    model: PipelineModel
    rows: DataFrame
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def labels(self) -> dict[str, list[str]]:
        """Training values of each categorical column, in index order."""
        indexer = self.model.stages[1]
        return {
            c: [v[len(_KEY_PREFIX):] for v in values]
            for c, values in zip(self.categorical, indexer.labelsArray)
        }

    def slot_names(self) -> list[str]:
        """The name of each position of the feature vector, from the fitted labels."""
        names = list(self.numeric)
        for c, values in self.labels.items():
            names.extend(f"{c}={v}" for v in values)
        return names

    def transform(self, customers: DataFrame) -> DataFrame:
        """Prepare new customer rows with the fitted model."""
        return self.model.transform(customers)


def category_encoding_stages(categorical: Sequence[str] = CHURN_CATEGORICAL_FEATURES) -> list:
    """Index categories by training frequency, then one-hot encode them.

    Indexes follow descending frequency with ties by value; NULL and values
    unseen in training share one extra index, which the encoder drops, so
    they encode as all zeros.
    """
    categorical = list(categorical)
    stages = []
    if categorical:
        keys = ", ".join(f"concat('{_KEY_PREFIX}', `{c}`) AS `{_key(c)}`" for c in categorical)
        stages.append(SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__"))
        stages.append(
            StringIndexer(
                inputCols=[_key(c) for c in categorical],
                outputCols=[_index(c) for c in categorical],
                stringOrderType="frequencyDesc",
                handleInvalid="keep",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[_index(c) for c in categorical],
                outputCols=[_onehot(c) for c in categorical],
                dropLast=True,
            )
        )
    return stages


def assembling_stages(
    numeric: Sequence[str] = CHURN_NUMERIC_FEATURES,
    categorical: Sequence[str] = CHURN_CATEGORICAL_FEATURES,
) -> list:
    """Assemble the numeric columns and the encoded categories, then scale without centring.

    A NULL or NaN numeric input is an error, not a silent default.
    """
    return [
        VectorAssembler(
            inputCols=list(numeric) + [_onehot(c) for c in categorical],
            outputCol="features",
            handleInvalid="error",
        ),
        StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True),
    ]


def _training_rows(labelled: DataFrame) -> DataFrame:
    train = labelled.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("no training rows to fit the churn features on")
    return train


def measured(numeric: Sequence[str] = CHURN_NUMERIC_FEATURES):
    """True for rows whose numeric features are all present (not NULL, not NaN)."""
    ok = F.lit(True)
    for c in numeric:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return F.coalesce(ok, F.lit(False))


def prepare_churn_features(
    labelled: DataFrame,
    numeric: Sequence[str] = CHURN_NUMERIC_FEATURES,
    categorical: Sequence[str] = CHURN_CATEGORICAL_FEATURES,
) -> ChurnFeatures:
    """Fit the churn feature preparation on ``split == 'train'`` rows and apply it to all rows.

    Categories are learned from all training rows, so vectors have a slot
    for each of them; scales are learned from rows with all measures.

    A row with a missing numeric measure (a customer row whose sales carry
    no timestamp has no recency) is never given a made-up value: it keeps
    its category encoding, but ``features`` and ``scaled_features`` are
    NULL, it takes no part in scaling, and models leave it unscored. The
    assembler itself still rejects NULL and NaN, so nothing slips through.
    """
    ok = measured(numeric)
    train = _training_rows(labelled)
    encoding = Pipeline(stages=category_encoding_stages(categorical)).fit(train)
    assembling = Pipeline(stages=assembling_stages(numeric, categorical)).fit(encoding.transform(train.where(ok)))
    model = PipelineModel(stages=encoding.stages + assembling.stages)
    unmeasured = (
        encoding.transform(labelled.where(~ok))
        .withColumn("features", F.lit(None).cast(VectorUDT()))
        .withColumn("scaled_features", F.lit(None).cast(VectorUDT()))
    )
    rows = model.transform(labelled.where(ok)).unionByName(unmeasured)
    return ChurnFeatures(model, rows, tuple(numeric), tuple(categorical))


def encode_categories(
    labelled: DataFrame, categorical: Sequence[str] = CHURN_CATEGORICAL_FEATURES
) -> ChurnFeatures:
    """Fit only the category encoding on training rows and apply it to all rows.

    Needs no numeric column, so it works where a customer has no usable
    measure (for example no timestamped sale, hence no recency).
    """
    model = Pipeline(stages=category_encoding_stages(categorical)).fit(_training_rows(labelled))
    return ChurnFeatures(model, model.transform(labelled), (), tuple(categorical))


def category_indexes(spark: SparkSession, prepared: ChurnFeatures) -> DataFrame:
    """``column_name, value, label_index``: the fitted indexes, plus the shared NULL/unseen index."""
    rows = []
    for c, values in prepared.labels.items():
        rows.extend((c, v, i) for i, v in enumerate(values))
        rows.append((c, None, len(values)))
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("label_index", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def one_hot_slots(prepared: ChurnFeatures, keys: Sequence[str] = ACTIVITY_KEYS) -> DataFrame:
    """Per customer row and categorical column: encoding ``size`` and ``hot_slot`` (NULL: all zeros)."""
    sizes = {c: len(v) for c, v in prepared.labels.items()}
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(sizes[c]).alias("size"),
                F.when(F.col(_index(c)) < sizes[c], F.col(_index(c)).cast("int")).alias("hot_slot"),
            )
            for c in prepared.categorical
        ]
    )
    return prepared.rows.select(*keys, F.explode(per_column).alias("e")).select(
        *keys, "e.column_name", "e.size", "e.hot_slot"
    )


def as_array(column: str, alias: str | None = None):
    """A vector column as ``array<double>``; a NULL vector stays NULL."""
    v = F.col(column)
    return F.when(v.isNotNull(), vector_to_array(v)).alias(alias or column)


@dataclass
class StandardizedSegments:
    """Segmentation features standardized over all customers, with the fitted scaler."""

    model: PipelineModel
    rows: DataFrame


def standardize_segment_features(
    features: DataFrame, columns: Sequence[str] = SEGMENT_FEATURES
) -> StandardizedSegments:
    """Z-score each feature over all customers: centred, divided by the sample stddev (0 if none).

    Adds ``z`` (vector) to every row of ``features``.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(columns), outputCol="_raw", handleInvalid="error"),
            StandardScaler(inputCol="_raw", outputCol="z", withMean=True, withStd=True),
        ]
    )
    model = pipeline.fit(features)
    return StandardizedSegments(model, model.transform(features).drop("_raw"))


def z_scores(standardized: DataFrame, columns: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """``customer_id`` and one ``z_<feature>`` double per standardized feature."""
    z = vector_to_array(F.col("z"))
    return standardized.select("customer_id", *[z[i].alias(f"z_{c}") for i, c in enumerate(columns)])
