"""Hyperparameter search grids for each classifier type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

Hyperparameters = Mapping[str, Any]

# Every hyperparameter and its Spark type, in the column order of the tuning log.
HYPERPARAMETER_TYPES = {
    "max_depth": "int",
    "min_instances": "int",
    "boosting_rounds": "int",
    "learning_rate": "double",
    "hidden_layers": "array<int>",
}


@dataclass(frozen=True)
class Grid:
    """A hyperparameter grid for one classifier type: the Cartesian product of ``axes``.

    Points are scored on the holdout set, and also on the training set if ``training_scores`` is set.
    """

    classifier: str
    axes: Mapping[str, Sequence]
    training_scores: bool = False

    @classmethod
    def single(cls, classifier: str, params: Hyperparameters) -> "Grid":
        """Build a single-point grid from ``params``, with training scores enabled."""
        axes = {name: [value] for name, value in params.items()}
        return cls(classifier, axes, training_scores=True)

    @property
    def points(self) -> list[Hyperparameters]:
        """The parameter combinations in ``grid_index`` order: the last axis varies fastest."""
        return [dict(zip(self.axes, values)) for values in product(*self.axes.values())]

    def around(self, indexes: Sequence[int]) -> "Grid":
        """Return the smallest subgrid containing the points at ``indexes``."""
        selected = [
            point for index, point in enumerate(self.points) if index in indexes
        ]
        axes = {
            name: [
                value
                for value in values
                if any(point[name] == value for point in selected)
            ]
            for name, values in self.axes.items()
        }
        return replace(self, axes=axes)


_LAYER_SIZES = (10, 20, 30)
_LAYER_SHAPES = (*product(_LAYER_SIZES), *product(_LAYER_SIZES, repeat=2))

TREE_GRID = Grid("tree", {"max_depth": range(6, 10), "min_instances": range(1, 7)})
FOREST_GRID = Grid("forest", {"max_depth": range(2, 10), "min_instances": range(1, 7)})
PERCEPTRON_GRID = Grid("perceptron", {"hidden_layers": _LAYER_SHAPES})
BOOSTED_GRID = Grid(
    "boosted",
    {
        "max_depth": range(6, 10),
        "boosting_rounds": (40, 60, 80),
        "learning_rate": (0.1, 0.2, 0.3),
    },
    training_scores=True,
)
STANDARD_GRIDS = (TREE_GRID, FOREST_GRID, BOOSTED_GRID, PERCEPTRON_GRID)

_WIDE_PARAM_RANGES = {"max_depth": range(2, 10), "min_instances": range(1, 15)}
WIDE_TREE_GRID = Grid("tree", _WIDE_PARAM_RANGES, training_scores=True)
WIDE_FOREST_GRID = Grid("forest", _WIDE_PARAM_RANGES, training_scores=True)

# When state is a feature, single trees require at least two rows per leaf.
STATE_TREE_GRID = Grid(
    "tree", {**_WIDE_PARAM_RANGES, "min_instances": range(2, 15)}, training_scores=True
)

# Baseline hyperparameters for each classifier, before any tuning.
DEFAULT_HYPERPARAMETERS = {
    "tree": {"max_depth": 6, "min_instances": 2},
    "forest": {"max_depth": 5, "min_instances": 2},
    "boosted": {"max_depth": 5, "boosting_rounds": 20, "learning_rate": 0.2},
    "perceptron": {"hidden_layers": (12, 4, 16, 4)},
}
