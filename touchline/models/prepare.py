"""Scaling, one-hot encoding and feature assembly.

The scaler divides each numeric feature by its population standard deviation
on the training rows, without centring; constant or all-missing columns are
left unscaled.  The divisors come from one aggregation and are baked into a
``SQLTransformer`` statement, so scaling is a native projection that saves
with the model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.features import CATEGORY_COLUMNS, PASSTHROUGH_COLUMNS

# Stand-in for a missing feature in models that cannot take NULL: a value far
# below every real feature lets a split send missing rows their own way.  The
# feature table itself keeps its NULLs.
MISSING_VALUE = -1.0e9
SCALED_SUFFIX = "__s"
ONEHOT_SUFFIX = "__oh"
INDEX_SUFFIX = "__ix"


def _q(name: str) -> str:
    return f"`{name}`"


def fit_divisors(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Population standard deviation of each column over non-missing
    training values; 1.0 where it is 0 or undefined."""
    # One aggregate over numbered values: Spark compiles no code for one of so many columns.
    values = train.select(F.posexplode(F.array(*[F.col(_q(c)).cast("double") for c in columns])).alias("at", "value"))
    found = dict(values.groupBy("at").agg(F.stddev_pop("value")).collect())
    out = {}
    for i, c in enumerate(columns):
        sd = found.get(i)
        out[c] = 1.0 if sd is None or sd == 0.0 or math.isnan(sd) else float(sd)
    return out


def scaling_statement(divisors: dict[str, float], fill_missing: bool) -> str:
    """SQLTransformer statement adding ``{col}__s`` = col / divisor."""
    parts = []
    for c, d in divisors.items():
        expr = f"CAST({_q(c)} AS DOUBLE) / {d!r}"
        if fill_missing:
            expr = f"COALESCE({expr}, {MISSING_VALUE!r})"
        parts.append(f"{expr} AS {_q(c + SCALED_SUFFIX)}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_encoders(train: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> PipelineModel:
    """One-hot encoders with categories learned from the training rows.

    Categories are the distinct non-NULL training values in ascending order;
    an unseen value or NULL encodes as all zeros (the indexer's extra
    "unknown" slot is the one dropped by the encoder).
    """
    indexer = StringIndexer(inputCols=list(categories),
                            outputCols=[c + INDEX_SUFFIX for c in categories],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[c + INDEX_SUFFIX for c in categories],
                            outputCols=[c + ONEHOT_SUFFIX for c in categories],
                            dropLast=True)
    return Pipeline(stages=[indexer, encoder]).fit(train.select(*categories))


def preparation_stages(train: DataFrame, numeric: Sequence[str],
                       categories: Sequence[str] = CATEGORY_COLUMNS,
                       passthrough: Sequence[str] = PASSTHROUGH_COLUMNS,
                       features_col: str = "features", fill_missing: bool = True) -> list:
    """Fitted stages turning feature-table rows into one feature vector:
    scaled numerics, one-hot blocks, passthrough columns.  Missing numerics become
    a very low value or, without ``fill_missing``, NaN."""
    divisors = fit_divisors(train, numeric)
    scaler = SQLTransformer(statement=scaling_statement(divisors, fill_missing))
    encoders = fit_encoders(train, categories)
    assembler = VectorAssembler(
        inputCols=[c + SCALED_SUFFIX for c in numeric] + [c + ONEHOT_SUFFIX for c in categories]
        + list(passthrough), outputCol=features_col, handleInvalid="keep")
    return [scaler, *encoders.stages, assembler]


def scaled_columns(train: DataFrame, table: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """``table`` with each numeric column divided by its training deviation,
    NULLs kept."""
    divisors = fit_divisors(train, numeric)
    return table.select(*[c for c in table.columns if c not in divisors],
                        *[(F.col(_q(c)).cast("double") / F.lit(d)).alias(c)
                          for c, d in divisors.items()])


def one_hot_arrays(train: DataFrame, table: DataFrame,
                   categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``table`` with one array<double> per category column."""
    encoded = fit_encoders(train, categories).transform(table)
    return encoded.select(*table.columns, *[vector_to_array(F.col(c + ONEHOT_SUFFIX))
                                            .alias(c + ONEHOT_SUFFIX) for c in categories])


def assembled_arrays(train: DataFrame, table: DataFrame, numeric: Sequence[str],
                     categories: Sequence[str] = CATEGORY_COLUMNS,
                     passthrough: Sequence[str] = PASSTHROUGH_COLUMNS) -> DataFrame:
    """One array per row: scaled numerics (NULL kept), one-hot blocks and the
    passthrough columns, in that order."""
    divisors = fit_divisors(train, numeric)
    encoded = fit_encoders(train, categories).transform(table)
    scaled = [(F.col(_q(c)).cast("double") / F.lit(divisors[c])) for c in numeric]
    return encoded.select(
        "match_id",
        F.concat(F.array(*scaled),
                 *[vector_to_array(F.col(c + ONEHOT_SUFFIX)) for c in categories],
                 F.array(*[F.col(_q(c)).cast("double") for c in passthrough])).alias("features"))
