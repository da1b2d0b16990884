"""Sparse rule ensembles (Friedman and Popescu, 2008).

Each path from the root of a shallow decision tree defines a conjunctive rule. Lasso logistic regression selects a
small subset of a random forest's rules, which is then compiled into a single column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, expr

from tabloom.operators.columns import columns_except
from tabloom.operators.partitioning import count_duplicates, shuffle_deterministically
from tabloom.operators.splits import SEED
from tabloom.sources.storage import Stager, scratch_tables

# Each training iteration is a Spark job, so tasks must be large enough to amortise the scheduling overhead.
_ROWS_PER_TASK = 10_000


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule) -> str:
    """Return a SQL expression that is 1.0 if a row meets all of the rule's conditions and 0.0 otherwise."""
    return f"double({' AND '.join(f'{condition}D' for condition in rule)})"


@dataclass(frozen=True)
class RuleSettings:
    """Hyperparameters for the random forest that generates candidate rules and the lasso that selects among them."""

    n_trees: int = 30
    max_conditions: int = 3
    min_rows_per_rule: int = 2
    penalty: float = 0.002
    seed: int = SEED


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weighted_rules: Sequence[tuple[Rule, float]] = ()

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weighted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def score(self) -> Column:
        """Return the probability of label 1, using only comparisons and arithmetic on the feature columns."""
        terms = [
            f"{self.intercept!r}D",
            *(
                f"{weight!r}D * {_rule_to_sql(rule)}"
                for rule, weight in self.weighted_rules
            ),
        ]
        return 1 / (1 + exp(-expr(" + ".join(terms))))

    def to_json(self) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict."""
        return {"intercept": self.intercept, "rules": list(self.weighted_rules)}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        """Load a model from the output of :meth:`to_json`."""
        return cls(
            data["intercept"],
            [
                (tuple(map(Condition._make, rule)), weight)
                for rule, weight in data["rules"]
            ],
        )


def _extract_tree_rules(
    node: Any, feature_names: Sequence[str], path: Rule = ()
) -> Iterator[Rule]:
    """Yield the rule for each descendant of ``node``. MLlib only exposes tree nodes as JVM objects."""
    if node.numDescendants():
        split = node.split()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            condition = Condition(
                feature_names[split.featureIndex()], above, split.threshold()
            )
            # A deeper split on the same feature and direction is stricter, so it replaces the ancestor's condition.
            rule = tuple(
                sorted(
                    [
                        condition,
                        *(
                            ancestor
                            for ancestor in path
                            if ancestor[:2] != condition[:2]
                        ),
                    ]
                )
            )
            yield rule
            yield from _extract_tree_rules(child, feature_names, rule)


def _generate_candidate_rules(
    examples: DataFrame, settings: RuleSettings
) -> list[Rule]:
    feature_names = columns_except(examples, ["label"])
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_conditions,
        minInstancesPerNode=settings.min_rows_per_rule,
        maxBins=256,
        seed=settings.seed,
    ).fit(
        examples.select(
            "label", array_to_vector(array(*feature_names)).alias("features")
        )
    )
    return sorted(
        {
            rule
            for tree in forest._java_obj.trees()
            for rule in _extract_tree_rules(tree.rootNode(), feature_names)
        }
    )


def _fit_rule_weights(
    examples: DataFrame, rules: Sequence[Rule], penalty: float, materialize: Stager
) -> RuleEnsemble:
    """Fit the lasso, aggregating rows by label and matching rules into weighted rows to shrink the solver's input."""
    rule_indicators = expr(f"array({', '.join(map(_rule_to_sql, rules))})").alias(
        "fired"
    )
    pattern_counts = materialize(
        examples.select("label", rule_indicators).groupBy("label", "fired").count()
    )
    # Disable standardisation so that rarely matching rules are penalised as much as common ones.
    lasso = LogisticRegression(
        weightCol="count", regParam=penalty, elasticNetParam=1.0, standardization=False
    )
    model = (
        lasso.setMaxIter(1000)
        .setTol(1e-4)
        .fit(pattern_counts.withColumn("features", array_to_vector("fired")))
    )
    selected_rules = [
        (rule, float(weight))
        for rule, weight in zip(rules, model.coefficients.toArray(), strict=True)
        if weight
    ]
    return RuleEnsemble(
        model.intercept, sorted(selected_rules, key=lambda entry: -abs(entry[1]))
    )


def fit_rule_ensemble(
    examples: DataFrame, settings: RuleSettings = RuleSettings()
) -> RuleEnsemble:
    """Fit a rule ensemble on rows with a 0/1 ``label``, using every other column as a numeric feature.

    If the input is empty or no split separates the classes, the model has no rules and predicts the smoothed
    positive rate.
    """
    with scratch_tables(examples.sparkSession) as materialize:
        examples = materialize(examples)
        n_rows, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        # The forest samples rows by position, so make the row order depend only on values for reproducibility.
        shuffled_df = shuffle_deterministically(
            count_duplicates(examples), n_rows // _ROWS_PER_TASK + 1, settings.seed
        )
        rules = (
            _generate_candidate_rules(shuffled_df, settings)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
        return _fit_rule_weights(examples, rules, settings.penalty, materialize)
