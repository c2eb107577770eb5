"""DuckDB reference SQL for the flower queries."""

from tabmill.plans.common_sql import label_correlations

_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

SPECIES_INDEX = """
SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::INT AS label,
    count(*) AS n
FROM flower_samples WHERE species NOT IN ('', '?') GROUP BY species"""

SPECIES_CORRELATIONS = f"""
WITH labelled AS (SELECT * FROM flower_samples JOIN ({SPECIES_INDEX}) USING (species))
{label_correlations("labelled", "label", _MEASUREMENTS)}"""
