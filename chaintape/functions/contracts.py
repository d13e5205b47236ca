"""Parse option contract names: root, YYMMDD, C or P, and the strike in thousandths.

Parsed fields are null for malformed names. Whitespace and case are not normalised.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit


def is_well_formed(name: str = "contract_name") -> Column:
    """Check whether the name ends in six digits, ``C`` or ``P``, and eight digits."""
    return expr(_is_well_formed_sql(name))


def root(name: str = "contract_name") -> Column:
    """Extract the root symbol, which precedes the expiration date."""
    return _null_if_malformed(name, f"left({name}, length({name}) - 15)")


def option_type(name: str = "contract_name") -> Column:
    """Return ``Call`` or ``Put``, indexing from the end to avoid matching a ``C`` in a long root."""
    return _null_if_malformed(
        name, f"if(substring({name}, -9, 1) = 'C', 'Call', 'Put')"
    )


def strike(name: str = "contract_name") -> Column:
    """Extract the strike price."""
    return _null_if_malformed(
        name, f"CAST(try_cast(right({name}, 8) AS INT) * 0.001 AS DECIMAL(18, 4))"
    )


def expiration_digits(name: str = "contract_name") -> Column:
    """Extract YYMMDD as an integer, without validating it as a date."""
    return _null_if_malformed(name, f"try_cast(substring({name}, -15, 6) AS INT)")


def expiration_month(name: str = "contract_name") -> Column:
    """Return the partition key of per-contract tables: YYMM as an integer, or 0 if malformed."""
    return coalesce(
        _null_if_malformed(name, f"try_cast(substring({name}, -15, 4) AS INT)"), lit(0)
    )


def expiration_date(name: str = "contract_name") -> Column:
    """Parse the expiration date (years 2000 to 2099), returning null for an invalid date."""
    year, month, day = (f"substring({name}, {start}, 2)" for start in (-15, -13, -11))
    return _null_if_malformed(
        name, f"try_cast(concat('20', {year}, '-', {month}, '-', {day}) AS DATE)"
    )


def _is_well_formed_sql(name: str) -> str:
    return f"right({name}, 15) RLIKE '^[0-9]{{6}}[CP][0-9]{{8}}'"


def _null_if_malformed(name: str, value_sql: str) -> Column:
    return expr(f"if({_is_well_formed_sql(name)}, {value_sql}, NULL)")
