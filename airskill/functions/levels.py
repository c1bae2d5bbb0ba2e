"""Classification of concentrations into air quality index levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr, lit, when

from airskill.domain import BREAKPOINTS, Breakpoints


def index_level(
    value_col: str = "value", breakpoints: Breakpoints = BREAKPOINTS
) -> Column:
    """Return the index level: 1 plus the number of breakpoints at or below ``value_col``.

    Breakpoints are selected by the row's ``indicator_id``. Returns null for a null value or an indicator without
    breakpoints. Unlike :func:`classify_by_boundaries`, this sum of comparisons supports whole-stage codegen.
    """
    return expr(index_level_sql(value_col, breakpoints))


def index_level_sql(
    value_col: str = "value", breakpoints: Breakpoints = BREAKPOINTS
) -> str:
    """Return :func:`index_level` as a SQL expression string."""
    when_clauses = [
        f"WHEN {int(indicator)} THEN 1"
        + "".join(f" + int({value_col} >= {float(limit)!r}D)" for limit in limits)
        for indicator, limits in breakpoints.items()
    ]
    return f"CASE indicator_id {' '.join(when_clauses)} END"


def get_breakpoints(
    indicator_id: Column, breakpoints: Breakpoints = BREAKPOINTS
) -> Column:
    """Return the indicator's breakpoints as an ascending array, or null if it has none."""
    return coalesce(
        *(
            when(indicator_id == key, lit(sorted(map(float, limits))))
            for key, limits in breakpoints.items()
        )
    )


def classify_by_boundaries(value: Column, boundaries: Column) -> Column:
    """Return 1 plus the number of ``boundaries`` array elements at or below ``value``, or null for a null value."""
    return when(
        value.isNotNull(),
        1 + array_size(F.filter(boundaries, lambda limit: limit <= value)),
    )
