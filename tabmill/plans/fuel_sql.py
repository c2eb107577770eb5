"""DuckDB reference SQL for the fuel economy queries."""

from tabmill.plans.common_sql import label_correlations, number

_FEATURES = ("cylinders", "hp", "acceleration", "modelyear")
_VARIABLES = (*_FEATURES, "mpg")

_TESTS = f"""
    typed AS (
        SELECT test_id, {number("mpg")} AS mpg, {number("cylinders")} AS cylinders,
            coalesce({number("horsepower")}, 80) AS hp,
            {number("acceleration")} AS acceleration, {number("modelyear")} AS modelyear,
            ({number("horsepower")}) IS NULL AS hp_imputed, car_name
        FROM fuel_tests),
    usable AS (SELECT * FROM typed WHERE mpg + cylinders + acceleration + modelyear IS NOT NULL)"""


def _least_squares(training_sql: str) -> str:
    """Build the ``fits`` CTE: one least-squares fit per ``grp``, by Gauss-Jordan elimination.

    The estimates are null if the solution is not unique.
    """
    variable_pairs = [(a, b) for a in _VARIABLES for b in _VARIABLES]
    variances = (
        f"if(min({v}) < max({v}), var_pop({v}), NULL) AS var_{v}" for v in _VARIABLES
    )
    query = f"""
        SELECT grp, count(*) AS n,
            {", ".join(f"avg({v}) AS mean_{v}" for v in _VARIABLES)},
            {", ".join(variances)},
            {", ".join(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in variable_pairs)}
        FROM ({training_sql}) GROUP BY grp"""
    for k in _FEATURES:
        pivot = f"if({k}_{k} > 1e-10 * var_{k}, {k}_{k}, NULL)"
        reduced_exprs = (
            f"{a}_{b} / {pivot}" if a == k else f"{a}_{b} - {a}_{k} * {k}_{b} / {pivot}"
            for a, b in variable_pairs
        )
        replacements = ", ".join(
            f"{expr} AS {a}_{b}" for expr, (a, b) in zip(reduced_exprs, variable_pairs)
        )
        query = f"SELECT * REPLACE ({replacements}) FROM ({query})"
    return f"""
    fits AS (
        SELECT grp, n,
            mean_mpg - {" - ".join(f"{f}_mpg * mean_{f}" for f in _FEATURES)} AS intercept,
            {", ".join(f"{f}_mpg AS coef_{f}" for f in _FEATURES)},
            1 - mpg_mpg / var_mpg AS r2
        FROM ({query}))"""


IMPUTED_HORSEPOWER = f"WITH {_TESTS} SELECT * EXCLUDE (car_name) FROM typed"

MPG_CORRELATIONS = f"WITH {_TESTS} {label_correlations('usable', 'mpg', _VARIABLES)}"

OVERALL_FIT = f"""
WITH {_TESTS}, {_least_squares("SELECT 0 AS grp, * FROM usable")}
SELECT * EXCLUDE (grp) FROM fits"""

FITS_BY_MAKE = f"""
WITH {_TESTS},
{_least_squares("SELECT lower(split_part(ltrim(car_name, ' '), ' ', 1)) AS grp, * FROM usable")}
SELECT grp AS make, n, if(n >= 20, COLUMNS('^(intercept|coef_.*|r2)$'), NULL) AS "\\1"
FROM fits WHERE grp NOT IN ('', '?')"""

HELD_OUT_YEAR_SCORES = f"""
WITH {_TESTS},
years AS (SELECT DISTINCT modelyear AS grp FROM usable),
{_least_squares("SELECT * FROM years JOIN usable ON modelyear <> grp")},
errors AS (
    SELECT modelyear, mpg,
        mpg - intercept - {" - ".join(f"coef_{f} * {f}" for f in _FEATURES)} AS miss
    FROM usable LEFT JOIN fits ON modelyear = grp)
SELECT modelyear, (SELECT count(*) FROM usable) - count(*) AS n_train, count(*) AS n_test,
    sqrt(avg(miss * miss)) AS rmse,
    if(min(mpg) < max(mpg), 1 - avg(miss * miss) / var_pop(mpg), NULL) AS r2
FROM errors GROUP BY modelyear"""

CAR_NAME_INDEX = """
WITH numbered AS (
    SELECT car_name, row_number() OVER (ORDER BY count(*) DESC, car_name) - 1 AS name_index
    FROM fuel_tests WHERE car_name IS NOT NULL GROUP BY car_name)
SELECT test_id, name_index, car_name AS decoded_name
FROM fuel_tests LEFT JOIN numbered USING (car_name)"""
