"""Train/validation splits. Assignment depends only on row ids and the seed, never on the table's physical layout."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, when

from tabloom.functions.dates import shift_month
from tabloom.functions.keys import seeded_hash
from tabloom.operators.reshape import fields
from tabloom.operators.series import SlicedSeries

SEED = 123
FOLD, ROLE = "nfold", "fold_role"
TRAIN, VALID = "train", "valid"


def is_train() -> Column:
    """Return a predicate that matches training rows."""
    return col(ROLE) == TRAIN


def is_valid() -> Column:
    """Return a predicate that matches validation rows."""
    return col(ROLE) == VALID


def _fold_role(is_holdout: Column) -> Column:
    return when(is_holdout, VALID).otherwise(TRAIN)


def _as_fraction(share: float) -> Fraction:
    if not 0 < share < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(10**6)


def _with_stratified_rank(
    rows: DataFrame, label: str, row_id: str, seed: int
) -> DataFrame:
    """Add ``_turn``, a global 1-based row number ordered by class, then pseudo-randomly within each class."""
    series = SlicedSeries.of(
        rows.withColumn("_draw", seeded_hash(seed, row_id)), [label, "_draw", row_id]
    )
    return series.row_number("_turn").to_frame().drop("_draw")


def assign_stratified_folds(
    rows: DataFrame, label: str, row_id: str, *, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``nfold``. Fold sizes differ by at most one, within each class and overall."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    ranked_df = _with_stratified_rank(rows, label, row_id, seed)
    return ranked_df.withColumn(FOLD, ((col("_turn") - 1) % n_folds).cast("int")).drop(
        "_turn"
    )


def assign_stratified_holdout(
    rows: DataFrame,
    label: str,
    row_id: str,
    *,
    valid_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold_role``, holding out ``valid_share`` of every class to within one row."""
    share = _as_fraction(valid_share)
    # A row is held out whenever floor(rank * share) increases.
    is_holdout = (
        col("_turn") % share.denominator
    ) * share.numerator % share.denominator < share.numerator
    return (
        _with_stratified_rank(rows, label, row_id, seed)
        .withColumn(ROLE, _fold_role(is_holdout))
        .drop("_turn")
    )


def assign_random_holdout(
    rows: DataFrame, row_id: str, *, valid_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``fold_role``, holding out each row with probability ``valid_share``. Requires no shuffle or count."""
    share = _as_fraction(valid_share)
    return rows.withColumn(
        ROLE,
        _fold_role(
            pmod(seeded_hash(seed, row_id), lit(share.denominator)) < share.numerator
        ),
    )


class Fold(ABC):
    """A train/validation split defined by predicates that can be pushed down to a scan."""

    @abstractmethod
    def trains(self) -> Column:
        """Return a predicate that matches this fold's training rows."""

    @abstractmethod
    def validates(self) -> Column:
        """Return a predicate that matches this fold's validation rows."""

    def role(self) -> Column:
        """Return each row's ``fold_role``, or null for rows outside the fold."""
        return when(self.trains(), TRAIN).when(self.validates(), VALID)


@dataclass(frozen=True)
class NumberedFold(Fold):
    """Validates on the rows whose ``nfold`` is ``number``, and trains on the rest."""

    number: int
    n_folds: int

    def trains(self) -> Column:
        return col(FOLD) != self.number

    def validates(self) -> Column:
        return col(FOLD) == self.number


@dataclass(frozen=True)
class MonthFold(Fold):
    """Trains on a range of ``yyyy-MM`` months, and validates on the eligible rows of a later month."""

    first_month: str
    last_month: str
    valid_month: str
    month_column: str = "yearmonth"
    eligible_column: str = "eligible"

    def __post_init__(self) -> None:
        if not self.first_month <= self.last_month < self.valid_month:
            raise ValueError(
                f"A fold must train on months before the one it validates on: {self}"
            )

    def trains(self) -> Column:
        return col(self.month_column).between(self.first_month, self.last_month)

    def validates(self) -> Column:
        return (col(self.month_column) == self.valid_month) & (
            col(self.eligible_column) == 1
        )


def numbered_folds(n_folds: int = 5) -> dict[int, NumberedFold]:
    """Return the fold definitions for a table produced by :func:`assign_stratified_folds`."""
    return {fold_id: NumberedFold(fold_id, n_folds) for fold_id in range(n_folds)}


def rolling_folds(
    valid_months: Sequence[str], train_months: int = 12
) -> dict[int, MonthFold]:
    """Return one fold per validation month, each training on the preceding ``train_months`` months."""
    return {
        fold_id: MonthFold(
            shift_month(month, -train_months), shift_month(month, -1), month
        )
        for fold_id, month in enumerate(valid_months)
    }


def select_folds(
    folds: Mapping[int, Fold], fold_ids: Iterable[int] | None
) -> dict[int, Fold]:
    """Return the requested folds, or all folds if ``fold_ids`` is None."""
    fold_ids = list(folds if fold_ids is None else fold_ids)
    if not fold_ids or not set(fold_ids) <= set(folds):
        raise ValueError(f"Choose folds among {list(folds)}, not {fold_ids}")
    return {fold_id: folds[fold_id] for fold_id in fold_ids}


def select_fold_rows(rows: DataFrame, fold: Fold) -> DataFrame:
    """Return a fold's training and validation rows, with their ``fold_role``."""
    return rows.filter(fold.trains() | fold.validates()).withColumn(ROLE, fold.role())


def expand_folds(rows: DataFrame, folds: Mapping[int, Fold]) -> DataFrame:
    """Replicate each row once per fold it belongs to, adding ``nfold`` and ``fold_role``."""
    assignments = array(
        *[
            fields({FOLD: lit(fold_id), ROLE: fold.role()})
            for fold_id, fold in folds.items()
        ]
    )
    return rows.select(inline(assignments), "*").filter(col(ROLE).isNotNull())
