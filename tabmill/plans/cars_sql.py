"""DuckDB reference SQL for the car queries."""

from tabmill.plans.common_sql import flag, number, union_all, z_score

_NAMES = ("doors", "body", "hp", "rpm", "mpg")

_FEATURES = f"""
    features AS (
        SELECT car_id, 1 - {flag("doors = 'two'")} AS doors, 1 - {flag("body = 'sedan'")} AS body,
            {number("hp")} AS hp, {number("rpm")} AS rpm, {number("mpg_city")} AS mpg
        FROM car_specs)"""

FEATURE_MOMENTS = f"WITH {_FEATURES}" + union_all(
    f"""SELECT '{name}' AS feature, count({name}) AS n, avg({name}) AS mean,
        stddev_samp({name}) AS stddev
    FROM features""" for name in _NAMES
)

Z_SCORES = f"""
WITH {_FEATURES}
SELECT car_id, {", ".join(f"{z_score(name)} AS z_{name}" for name in _NAMES)} FROM features"""

_SQUARED_DISTANCE = " + ".join(
    f"coalesce((f.{name} - c.{name}) ** 2 / (SELECT nullif(var_samp({name}), 0) FROM features), 0)"
    for name in _NAMES
)

NEAREST_TYPICAL_CAR = f"""
WITH {_FEATURES},
centers (cluster_id, doors, body, hp, rpm, mpg) AS (
    VALUES (0, 0, 0, 60, 5500, 35), (1, 1, 0, 100, 5000, 25),
           (2, 0, 1, 150, 5500, 20), (3, 1, 1, 200, 4500, 15))
SELECT car_id, cluster_id, {_SQUARED_DISTANCE} AS squared_distance
FROM features f JOIN centers c ON f.hp + f.rpm + f.mpg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY {_SQUARED_DISTANCE}, cluster_id) = 1"""
