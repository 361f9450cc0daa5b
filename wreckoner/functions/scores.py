"""Column expressions for label counts, confusion matrices and classification metrics.

A confusion matrix is an array column of 16 counts, indexed by ``4 * label + prediction``. It is
aggregated map-side before any shuffle, and each metric derives from it. Arguments are column names.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, expr, try_divide

from wreckoner.schema import LABELS, N_LABELS

_CELLS = range(N_LABELS * N_LABELS)


def label_counts(weight: str = "1") -> Column:
    """Aggregate the row count, or the total ``weight``, for each value of ``label``."""
    return _histogram("label", LABELS, weight)


def confusion(weight: str = "1", prediction: str = "prediction") -> Column:
    """Aggregate the ``label`` and ``prediction`` columns into a confusion matrix."""
    return _histogram(f"{N_LABELS} * label + {prediction}", _CELLS, weight)


def index_of_max(array_col: str, tolerance: float = 0.0) -> Column:
    """Return the argmax: the lowest label whose value is within ``tolerance`` of the maximum."""
    cases = " ".join(
        f"WHEN array_max({array_col}) - {array_col}[{label}] <= {tolerance!r}D THEN {label}"
        for label in LABELS
    )
    return expr(f"CASE {cases} END")


def n_rows(matrix: str) -> Column:
    """Return the total number of rows counted in a confusion matrix."""
    return expr(_sum_cells_sql(matrix, _CELLS))


def n_too_low(matrix: str) -> Column:
    """Count the rows whose prediction is lower than the true label."""
    return expr(
        _sum_cells_sql(
            matrix, (cell for cell in _CELLS if cell % N_LABELS < cell // N_LABELS)
        )
    )


def n_too_high(matrix: str) -> Column:
    """Count the rows whose prediction is higher than the true label."""
    return expr(
        _sum_cells_sql(
            matrix, (cell for cell in _CELLS if cell % N_LABELS > cell // N_LABELS)
        )
    )


def actual_counts(matrix: str) -> Column:
    """Return the row count (support) for each true label."""
    return array(*(expr(_actual_count_sql(matrix, label)) for label in LABELS))


def predicted_counts(matrix: str) -> Column:
    """Return the row count for each predicted label."""
    return array(*(expr(_predicted_count_sql(matrix, label)) for label in LABELS))


def correct_counts(matrix: str) -> Column:
    """Return the true positive count for each label."""
    return array(*(expr(_correct_count_sql(matrix, label)) for label in LABELS))


def accuracy(matrix: str) -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    correct_sql = " + ".join(_correct_count_sql(matrix, label) for label in LABELS)
    return try_divide(expr(correct_sql), n_rows(matrix))


def weighted_f1(matrix: str) -> Column:
    """Return the support-weighted mean of the per-label F1 scores, or null if there are no rows."""
    terms = (
        f"{_actual_count_sql(matrix, label)} * (2D * {_correct_count_sql(matrix, label)}"
        f" / greatest({_actual_count_sql(matrix, label)} + {_predicted_count_sql(matrix, label)}, 1))"
        for label in LABELS
    )
    return try_divide(expr(" + ".join(terms)), n_rows(matrix))


def baseline_accuracy(matrix: str) -> Column:
    """Return the accuracy of the majority-class baseline, or null if there are no rows."""
    return try_divide(array_max(actual_counts(matrix)), n_rows(matrix))


def baseline_f1(matrix: str) -> Column:
    """Return the weighted F1 of the majority-class baseline, or null if there are no rows."""
    majority_fraction = baseline_accuracy(matrix)
    return 2 * majority_fraction * majority_fraction / (1 + majority_fraction)


def summary_metrics(matrix: str) -> list[Column]:
    """Return the ``n_rows``, ``accuracy`` and ``f1`` columns."""
    return [
        n_rows(matrix).alias("n_rows"),
        accuracy(matrix).alias("accuracy"),
        weighted_f1(matrix).alias("f1"),
    ]


def _histogram(key: str, values: Iterable[int], weight: str) -> Column:
    sums = (f"coalesce(sum(if({key} = {value}, {weight}, 0)), 0)" for value in values)
    return expr(f"array({', '.join(sums)})")


def _sum_cells_sql(matrix: str, cells: Iterable[int]) -> str:
    return "(" + " + ".join(f"{matrix}[{cell}]" for cell in cells) + ")"


def _actual_count_sql(matrix: str, label: int) -> str:
    return _sum_cells_sql(
        matrix, (N_LABELS * label + predicted for predicted in LABELS)
    )


def _predicted_count_sql(matrix: str, label: int) -> str:
    return _sum_cells_sql(matrix, (N_LABELS * actual + label for actual in LABELS))


def _correct_count_sql(matrix: str, label: int) -> str:
    return f"{matrix}[{N_LABELS * label + label}]"
