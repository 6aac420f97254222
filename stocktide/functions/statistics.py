"""Statistical helpers for integer columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rational approximations of the normal quantile (Wichura, Algorithm AS 241, 1988) for the central, tail and
# far tail regions. Each holds the numerator and denominator coefficients, highest degree first.
_CENTRAL_COEFFS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFS = (
    (
        7.745450142783414e-4,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-9,
        5.475938084995345e-4,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-7,
        1.8463183175100548e-5,
        7.868691311456133e-4,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_decimal38(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)``, since products of large counts overflow 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def square(value: Column | str) -> Column:
    """Return the exact square of an integer."""
    widened = to_decimal38(value)
    return widened * widened


def scaled_variance(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Return the population variance times ``count`` squared. This is an integer, so comparisons are exact."""
    return to_decimal38(count) * sum_of_squares - square(total)


def population_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the population standard deviation from a count, sum and sum of squares, or null if ``count`` is 0.

    Zeros add nothing to either sum, so a sparse series needs no rows for its empty days.
    """
    return F.try_divide(F.sqrt(scaled_variance(count, total, sum_of_squares)), count)


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) of a probability between 0 and 1, to about 15 digits."""

    def evaluate_rational(polynomials: tuple, x: Column) -> Column:
        numerator, denominator = (
            reduce(lambda acc, coeff: acc * x + coeff, coeffs) for coeffs in polynomials
        )
        return numerator / denominator

    offset = probability - 0.5
    tail_arg = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    tail = F.when(
        tail_arg <= 5, evaluate_rational(_TAIL_COEFFS, tail_arg - 1.6)
    ).otherwise(evaluate_rational(_FAR_TAIL_COEFFS, tail_arg - 5))
    central = offset * evaluate_rational(_CENTRAL_COEFFS, 0.180625 - offset**2)
    return F.when(F.abs(offset) <= 0.425, central).otherwise(F.signum(offset) * tail)
