"""Exact monetary arithmetic. Input doubles are summed and compared as integer cents.

Floating-point sums depend on row order, which would make alerts nondeterministic for a month whose
spend is exactly at a threshold, so cents are stored as decimals. Decimals are limited to 38 digits
while a finite double can have 309, so amounts of 10^22 dollars or more are summed separately as
doubles.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"

_LARGE_AMOUNT_THRESHOLD = 1e22
# Large amounts are stored in units of this many dollars, so sums and multiples do not overflow.
_LARGE_AMOUNT_SCALE = 2.0**128
# At or above this magnitude, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 9e13

Number = Column | int


def is_finite(amount: Column | str) -> Column:
    """Check whether an amount is finite: false for NaN and infinities, null for null."""
    return F.abs(amount) < float("inf")


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide integers exactly and round half away from zero. Division by zero returns null."""
    divisor = F.abs(denominator).cast(INTEGER_DECIMAL_TYPE)
    dividend = F.abs(numerator).cast(INTEGER_DECIMAL_TYPE) * 2 + divisor
    magnitude = F.try_divide(
        dividend - F.try_mod(dividend, divisor * 2), divisor * 2
    ).cast(INTEGER_DECIMAL_TYPE)
    return magnitude * F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)


class Cents:
    """A monetary amount represented by two column expressions.

    `exact` holds integer cents. `vast` holds very large amounts as a scaled double and is usually
    0. Both are null for an unknown amount. In a DataFrame, they are fields of one struct column.
    """

    def __init__(self, exact: Column, vast: Column):
        self.exact, self.vast = exact, vast

    @classmethod
    def from_dollars(cls, amount: Column | str = "total_amount") -> "Cents":
        """Convert dollars to cents, rounding half away from zero. Non-finite values become null."""
        amount = F.col(amount) if isinstance(amount, str) else amount
        scaled = amount * 100
        rounded = F.rint(scaled)
        # The decimal cast converts via a string. Only near-ties and large values need it.
        use_fast_path = (F.abs(scaled) < 1e13) & (F.abs(scaled - rounded) < 0.25)
        fits_decimal = F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
        is_finite_amount = is_finite(amount)
        exact = (
            F.when(use_fast_path, rounded.cast("long").cast(INTEGER_DECIMAL_TYPE))
            .when(
                fits_decimal,
                (amount.try_cast("decimal(25,2)") * 100).cast(INTEGER_DECIMAL_TYPE),
            )
            .when(is_finite_amount, F.lit(0).cast(INTEGER_DECIMAL_TYPE))
        )
        return cls(
            exact,
            F.when(fits_decimal, 0.0).when(
                is_finite_amount, amount / _LARGE_AMOUNT_SCALE
            ),
        )

    @classmethod
    def of(cls, column: Column | str) -> "Cents":
        """Read an amount from a struct column created by `packed` or `alias`."""
        column = F.col(column) if isinstance(column, str) else column
        return cls(column["exact"], column["vast"])

    def packed(self) -> Column:
        return F.struct(
            self.exact.cast(INTEGER_DECIMAL_TYPE).alias("exact"),
            self.vast.alias("vast"),
        )

    def alias(self, name: str) -> Column:
        return self.packed().alias(name)

    def is_known(self) -> Column:
        return self.exact.isNotNull()

    def map(self, func: Callable[[Column], Column]) -> "Cents":
        """Apply a linear function, such as a sum or a row filter, to both components."""
        return Cents(func(self.exact), func(self.vast))

    def sum(self, window: WindowSpec | None = None) -> "Cents":
        return self.map(lambda col: F.sum(col).over(window) if window else F.sum(col))

    def where(self, condition: Column) -> "Cents":
        return self.map(lambda col: F.when(condition, col))

    def or_zero(self) -> "Cents":
        return self.map(F.zeroifnull)

    def __add__(self, other: "Cents") -> "Cents":
        return Cents(self.exact + other.exact, self.vast + other.vast)

    def __sub__(self, other: "Cents") -> "Cents":
        return Cents(self.exact - other.exact, self.vast - other.vast)

    def __mul__(self, factor: Number) -> "Cents":
        return self.map(lambda col: col * factor)

    def share(self, numerator: Number, denominator: Column) -> "Cents":
        """Prorate the amount by `numerator / denominator`, rounding to cents."""
        exact = divide_rounded(self.exact * numerator, denominator)
        return Cents(exact, self.vast * F.try_divide(F.lit(numerator), denominator))

    def _in_vast_units(self) -> Column:
        return self.vast + self.exact.cast("double") / (100 * _LARGE_AMOUNT_SCALE)

    def at_least(self, threshold_cents: Number) -> Column:
        """Check whether the amount is at least `threshold_cents`.

        Exact for thresholds below 2^53, because rounding to a double cannot cross such a threshold.
        """
        return (
            self.exact.cast("double") + self.vast * (100 * _LARGE_AMOUNT_SCALE)
            >= threshold_cents
        )

    def dollars(self, divisor: Number = 1) -> Column:
        """Convert to dollars and divide by `divisor`, rounding only once; null if it is 0."""
        count = F.lit(divisor).cast("double")
        base_dollars = F.try_divide(self.exact.cast("double"), count * 100)
        return base_dollars + F.try_divide(self.vast, count) * _LARGE_AMOUNT_SCALE

    def largest_first(self) -> list[Column]:
        """Return descending sort keys. `exact` breaks ties between amounts equal as doubles."""
        return [self._in_vast_units().desc(), self.exact.desc()]

    def text(self) -> Column:
        """Format as dollars with two decimal places and no exponent or thousands separators."""
        exact_text = (self.exact * F.lit(Decimal("0.01"))).cast("string")
        return F.when(
            self.vast != 0, F.format_string("%.2f", self.dollars())
        ).otherwise(exact_text)

    def percent_text(self, base: "Cents") -> Column:
        """Format as an integer percentage of `base` with no exponent; null if `base` is zero."""
        exact_text = divide_rounded(self.exact * 100, base.exact).cast("string")
        approx_pct = F.round(
            F.try_divide(self._in_vast_units() * 100, base._in_vast_units())
        )
        is_exact = (self.vast == 0) & (base.vast == 0)
        return F.when(is_exact, exact_text).when(
            approx_pct.isNotNull(), F.format_string("%.0f", approx_pct)
        )


def total_cents(amounts: Column, finish: Callable[[Cents], Column]) -> Column:
    """Sum an array of `Cents` structs and apply `finish` to the total."""
    return F.aggregate(
        amounts,
        Cents(F.lit(0), F.lit(0.0)).packed(),
        lambda acc, amount: (Cents.of(acc) + Cents.of(amount)).packed(),
        lambda total: finish(Cents.of(total)),
    )


def round_to_cents(amount: Column | str = "total_amount") -> Column:
    """Round a dollar amount to the nearest cent. Non-finite values become null.

    The result is a double, so use it for comparing or grouping but not for summing.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded = Cents.from_dollars(amount).exact.cast("double") / 100
    return F.when(F.abs(amount) < _CENT_PRECISION_LIMIT, rounded).when(
        is_finite(amount), amount
    )
