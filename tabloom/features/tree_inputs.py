"""Encode features for tree models that do not support nulls or high-cardinality categoricals.

Categorical features use smoothed target encoding, so a single split can separate low-mean from high-mean categories
at any cardinality. Numeric nulls are imputed with a sentinel below all other values, which a split can isolate.
"""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tabloom.features.base import DataclassModel
from tabloom.features.categories import CategoryTable
from tabloom.functions.keys import seeded_hash
from tabloom.operators.columns import categorical_columns, named, quoted
from tabloom.operators.reshape import fields, melt
from tabloom.operators.splits import is_train

# Pickle by value so executors can run clamp_batch without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Close to the float32 maximum.
FLOAT_CLAMP_LIMIT = 3e38
# Prior weight, in rows, used to shrink each category mean toward the global mean.
TARGET_ENCODING_SMOOTHING = 10
TARGET_ENCODING_FOLDS = 5


def _to_category_key(name: str) -> Column:
    """Convert a column to a non-null string key, so nulls form their own category."""
    return F.expr(f"coalesce('=' || string({quoted(name)}), 'missing')")


def _build_double_array_sql(exprs: Iterable[str]) -> str:
    doubles = ", ".join(f"double({expr})" for expr in exprs)
    return f"cast(array({doubles}) AS array<double>)"


def _to_float_array(doubles: str) -> Column:
    """Convert an ``array<double>`` SQL expression to a clamped ``array<float>`` column.

    Single precision masks rounding noise from distributed sums, which would make training non-deterministic. Since
    ``greatest`` ignores nulls, the clamp both prevents overflow to infinity and maps nulls to the lower bound.
    """
    return F.expr(
        f"transform({doubles}, x -> float(least(greatest(x, {-FLOAT_CLAMP_LIMIT}), {FLOAT_CLAMP_LIMIT})))"
    )


def clamp_batch(arrays: pa.Array) -> np.ndarray:
    """Vectorised :func:`_to_float_array` with flattened output. Avoids Spark's interpreted per-element evaluation."""
    values = arrays.flatten().fill_null(-FLOAT_CLAMP_LIMIT).to_numpy()
    return (
        np.fmin(values, FLOAT_CLAMP_LIMIT)
        .clip(min=-FLOAT_CLAMP_LIMIT)
        .astype(np.float32)
    )


@dataclass(eq=False)
class TreeFeatureEncoderModel(DataclassModel):
    """A fitted encoder that adds the array :attr:`columns` from which :meth:`vector` assembles feature vectors."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    label_means: Mapping[str, float]
    category_means: CategoryTable | None

    @property
    def features(self) -> list[str]:
        """The feature names, in vector order."""
        return [*self.numeric, *self.categorical]

    @property
    def columns(self) -> list[str]:
        """The output column names: one shared numeric array and one target-encoded array per label."""
        return ["_numbers", *(f"_categories_{label}" for label in self.label_means)]

    @property
    def width(self) -> int:
        """The total number of elements across all :attr:`columns`."""
        return len(self.numeric) + len(self.label_means) * len(self.categorical)

    def places(self, label: str) -> list[int]:
        """Return the indices of a label's :meth:`array` elements within the concatenated :attr:`columns`."""
        offset = len(self.numeric) + list(self.label_means).index(label) * len(
            self.categorical
        )
        return [
            *range(len(self.numeric)),
            *range(offset, offset + len(self.categorical)),
        ]

    def array(self, label: str) -> Column:
        """Build the feature array for a label's model from the encoded columns."""
        return concat("_numbers", f"_categories_{label}")

    def vector(self, label: str) -> Column:
        """Return :meth:`array` as an MLlib vector."""
        return array_to_vector(self.array(label))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(dataset, _to_category_key)

    def encode(self, dataset: DataFrame, key_fn: Callable[[str], Column]) -> DataFrame:
        """Add the encoded :attr:`columns`. ``key_fn`` maps each categorical column name to its lookup key."""
        df, exprs, temp_cols = self.looked_up(dataset, key_fn)
        return df.withColumns(
            dict(zip(self.columns, map(_to_float_array, exprs)))
        ).drop(*temp_cols)

    def looked_up(
        self,
        dataset: DataFrame,
        key_fn: Callable[[str], Column] = _to_category_key,
        *,
        prefix: str = "_means",
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Attach category means. Return the DataFrame, double-array SQL for :attr:`columns`, and temp column names."""
        lookups = {
            f"{prefix}{i}": (name, key_fn(name))
            for i, name in enumerate(self.categorical)
        }
        df = self.category_means.attach(dataset, lookups) if lookups else dataset
        exprs = [_build_double_array_sql(map(quoted, self.numeric))]
        for label, prior in self.label_means.items():
            exprs.append(
                _build_double_array_sql(
                    f"coalesce({entry}.{quoted(label)}, double('{prior}'))"
                    for entry in lookups
                )
            )
        return df, exprs, list(lookups)


def _smoothed_mean(label: str, prior: float) -> Column:
    """Compute the smoothed out-of-fold mean from per-category, per-fold sums. A null fold uses all folds."""

    def out_of_fold_sum(total: Column) -> Column:
        fold_total = zeroifnull(total)
        is_rollup = col("_part").isNull()
        category_total = F.max(when(is_rollup, fold_total)).over(
            Window.partitionBy("column_name", "value")
        )
        return when(is_rollup, category_total).otherwise(category_total - fold_total)

    return (
        out_of_fold_sum(col(label)["total"]) + TARGET_ENCODING_SMOOTHING * prior
    ) / (out_of_fold_sum(col(label)["n"]) + TARGET_ENCODING_SMOOTHING)


def fit_encoding(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    seed: int,
    *,
    robust: bool = False,
) -> tuple[TreeFeatureEncoderModel, Callable[[DataFrame], DataFrame]]:
    """Fit target encoding for string and categorical features. Return the model and a function for encoding ``df``.

    Only ``train`` rows are used for fitting. Each is assigned to a fold by hashing all its columns, so ``df`` should
    include row ids. The returned function encodes training rows out-of-fold to prevent target leakage.
    ``robust`` averages labels on a log-like (asinh) scale, so skewed categories rank closer to their median order.
    """
    fold = when(
        is_train(),
        pmod(seeded_hash(seed, *map(named, df.columns)), lit(TARGET_ENCODING_FOLDS)),
    )
    train_df = df.filter(is_train()).withColumns(
        {"_part": fold} | {label: asinh(label) for label in labels if robust}
    )
    label_means = {
        label: mean or 0.0
        for label, mean in zip(labels, train_df.agg(*map(avg, labels)).first())
    }
    categorical = [name for name in categorical_columns(df) if name in features]
    encoder = TreeFeatureEncoderModel(
        [name for name in features if name not in categorical],
        categorical,
        label_means,
        None,
    )
    if not categorical:
        return encoder, encoder.transform

    categories = train_df.select(
        "_part", *labels, *[_to_category_key(name).alias(name) for name in categorical]
    )
    keys = ["column_name", "value", "_part"]
    grouped = melt(categories, ["_part", *labels], categorical, *keys[:2]).groupingSets(
        [keys, keys[:2]], *keys
    )
    sums = grouped.agg(
        *[
            fields({"total": F.sum(label), "n": count(label)}).alias(label)
            for label in labels
        ]
    )
    means = sums.withColumns(
        {label: _smoothed_mean(label, prior) for label, prior in label_means.items()}
    )
    oof_means = CategoryTable.of(
        means.withColumn("value", concat_ws("", "_part", "value"))
    )
    full_train_means = CategoryTable.of(
        oof_means.entries.filter(col("_part").isNull()).drop("_part")
    )

    oof_encoder = replace(encoder, category_means=oof_means)

    def encode_out_of_fold(dataset: DataFrame) -> DataFrame:
        with_folds = dataset.withColumn("_part", fold)
        return oof_encoder.encode(
            with_folds, lambda name: concat_ws("", "_part", _to_category_key(name))
        ).drop("_part")

    return replace(encoder, category_means=full_train_means), encode_out_of_fold


def encode_for_training(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    seed: int,
    *,
    robust: bool = False,
) -> tuple[TreeFeatureEncoderModel, DataFrame]:
    """Run :func:`fit_encoding` and return the fitted model and the encoded DataFrame."""
    encoder, encode = fit_encoding(df, features, labels, seed, robust=robust)
    return encoder, encode(df)
