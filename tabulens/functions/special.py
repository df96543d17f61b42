"""Statistical special functions, evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many denominator degrees of freedom, the F distribution has effectively converged
# and the argument of the beta function would round towards 1.
_MAX_DEGREES_OF_FREEDOM = 1e9


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def f_upper_tail(
    f_stat: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the F distribution's upper-tail probability at `f_stat`, or null for a null input."""
    capped_dof = F.least(denominator_dof, F.lit(_MAX_DEGREES_OF_FREEDOM))
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        capped_dof / (capped_dof + numerator_dof * f_stat),
        capped_dof / 2.0,
        numerator_dof / 2.0,
    )
    return F.when(f_stat.isNotNull(), p_value.cast("double"))


def digamma(col_name: str) -> Column:
    """Compute digamma of a positive column using six recurrence steps and Stirling's series."""
    y = f"({col_name} + 6D)"
    recurrence_sum = " + ".join(f"1D / ({col_name} + {step})" for step in range(6))
    return F.expr(
        f"ln({y}) - 0.5D / {y} - pow({y}, -2) / 12 + pow({y}, -4) / 120 - pow({y}, -6) / 252"
        f" + pow({y}, -8) / 240 - pow({y}, -10) / 132 - ({recurrence_sum})"
    )
