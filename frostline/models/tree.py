"""Decision tree dataclasses that compile to a single ``CASE`` expression, so scoring is a projection in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Leaf:
    """A leaf node holding the number of training samples per class."""

    counts: tuple[int, ...]

    @property
    def predicted(self) -> int:
        """The majority class, with ties broken by the lowest label."""
        return self.counts.index(max(self.counts))

    @property
    def shares(self) -> list[float]:
        """The class probabilities."""
        return [count / max(1, sum(self.counts)) for count in self.counts]


@dataclass(frozen=True)
class Split:
    """A threshold split on one feature. Null and NaN take the ``above`` branch, matching on-device scoring."""

    feature: str
    threshold: float
    at_most: Tree
    above: Tree


Tree = Leaf | Split
Outcome = bool | int | float | str


def get_leaves(tree: Tree) -> list[Leaf]:
    """Return the leaves from left to right. This order defines the leaf indices."""
    return (
        [tree]
        if isinstance(tree, Leaf)
        else get_leaves(tree.at_most) + get_leaves(tree.above)
    )


def rules(tree: Tree, conditions: tuple[str, ...] = ()) -> list[str]:
    """Return each leaf's decision rule: the conditions on its path from the root."""
    if isinstance(tree, Leaf):
        return [" AND ".join(conditions) or "TRUE"]
    left_condition, right_condition = (
        f"{tree.feature} {op} {tree.threshold!r}" for op in ("<=", ">")
    )
    return rules(tree.at_most, (*conditions, left_condition)) + rules(
        tree.above, (*conditions, right_condition)
    )


def to_sql(tree: Tree, outcomes: Iterator[Outcome]) -> str:
    """Compile the tree to a SQL expression, consuming one value of ``outcomes`` per leaf from left to right."""
    if isinstance(tree, Leaf):
        return _sql_literal(next(outcomes))
    left_sql = to_sql(tree.at_most, outcomes)
    right_sql = to_sql(tree.above, outcomes)
    return f"CASE WHEN {tree.feature} <= {_sql_literal(tree.threshold)} THEN {left_sql} ELSE {right_sql} END"


def score(tree: Tree, outcome_fn: Callable[[Leaf], Outcome]) -> Column:
    """Return the value of ``outcome_fn`` for each row's leaf."""
    return F.expr(to_sql(tree, map(outcome_fn, get_leaves(tree))))


def predict(tree: Tree) -> Column:
    """Return the predicted class for each row."""
    return score(tree, lambda leaf: leaf.predicted)


def predict_probability(tree: Tree, label: int) -> Column:
    """Return the predicted probability of class ``label`` for each row."""
    return score(tree, lambda leaf: leaf.shares[label])


def leaf_index(tree: Tree) -> Column:
    """Return the index of each row's leaf."""
    return F.expr(to_sql(tree, iter(range(len(get_leaves(tree))))))


def leaf_rule(tree: Tree) -> Column:
    """Return the decision rule of each row's leaf."""
    return F.expr(to_sql(tree, iter(rules(tree))))


def with_leaves(tree: Tree, new_leaves: Iterator[Leaf]) -> Tree:
    """Return a copy of the tree with its leaves replaced by ``new_leaves``, from left to right."""
    if isinstance(tree, Leaf):
        return next(new_leaves)
    return replace(
        tree,
        at_most=with_leaves(tree.at_most, new_leaves),
        above=with_leaves(tree.above, new_leaves),
    )


def with_feature_expression(tree: Tree, feature: str, expression: str) -> Tree:
    """Return a copy of the tree with ``feature`` replaced by a SQL expression."""
    if isinstance(tree, Leaf):
        return tree
    branches = (
        with_feature_expression(branch, feature, expression)
        for branch in (tree.at_most, tree.above)
    )
    return Split(
        expression if tree.feature == feature else tree.feature,
        tree.threshold,
        *branches,
    )


def truncate_tree(tree: Tree, depth: int) -> Tree:
    """Prune the tree to ``depth``, which is equivalent to stopping greedy training at that depth."""
    if isinstance(tree, Leaf) or depth == 0:
        return Leaf(tuple(map(sum, zip(*(leaf.counts for leaf in get_leaves(tree))))))
    return replace(
        tree,
        at_most=truncate_tree(tree.at_most, depth - 1),
        above=truncate_tree(tree.above, depth - 1),
    )


def from_dict(node: dict) -> Tree:
    """Deserialize a tree from its ``dataclasses.asdict`` representation."""
    if "counts" in node:
        return Leaf(tuple(node["counts"]))
    return Split(
        node["feature"],
        node["threshold"],
        from_dict(node["at_most"]),
        from_dict(node["above"]),
    )


def _sql_literal(value: Outcome) -> str:
    return f"{value!r}D" if isinstance(value, float) else repr(value)
