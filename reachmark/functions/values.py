"""General-purpose column expressions for scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Round scores before comparing them with a threshold, so that nondeterministic floating-point
# summation order across the cluster cannot change the outcome.
SCORE_DECIMALS = 9


def column(col: ColumnOrName) -> Column:
    """Resolve a column name to a Column, returning Column inputs unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_present(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as present."""
    return column(text).isNotNull() & (column(text) != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(text), F.lit(""))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return F.try_divide(column(numerator), column(denominator))


def round_score(score: ColumnOrName) -> Column:
    """Round a score to remove floating-point noise before a threshold comparison."""
    return F.round(column(score), SCORE_DECIMALS)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so ``select`` or ``withColumn`` evaluates it once per row.

    The optimizer inlines a projected expression into every filter that references it. Generators
    are not inlined, so wrapping the expression in a single-row generator avoids recomputation.
    """
    return F.explode(F.array(expr))
