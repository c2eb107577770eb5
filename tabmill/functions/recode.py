"""Categorical encoding. Matching is exact, and null never matches."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | float | int | None


def recode(
    value: Column, mapping: Mapping[Scalar, Scalar], default: Scalar | Column
) -> Column:
    """Replace values using ``mapping``. Unmapped values and nulls become ``default``."""
    if not mapping:
        return F.lit(default)
    (first_category, first_code), *rest = mapping.items()
    case_expr = F.when(value == first_category, first_code)
    for category, code in rest:
        case_expr = case_expr.when(value == category, code)
    return case_expr.otherwise(default)


def indicator(value: Column, category: Scalar) -> Column:
    """Return 1.0 where ``value`` equals ``category``, otherwise 0.0."""
    return recode(value, {category: 1.0}, 0.0)


def one_hot(value: Column, categories: Iterable[str], prefix: str = "") -> list[Column]:
    """Return an indicator column named after each category. Unknown values encode as all zeros."""
    return [
        indicator(value, category).alias(prefix + category) for category in categories
    ]


def impute(value: Column, fill_value: Scalar) -> Column:
    """Fill nulls with a constant."""
    return F.coalesce(value, F.lit(fill_value))
