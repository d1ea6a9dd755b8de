"""Numeric parsing for untrusted strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Stricter than Spark's cast, which also accepts 'NaN', '1d' and hexadecimal floats.
_DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def finite_number(text: str) -> Column:
    """Parse a decimal string as a finite double."""
    return expr(f"""CASE WHEN NOT {text} RLIKE r'{_DECIMAL_NUMBER_PATTERN}' THEN NULL
            WHEN abs(double({text})) < double('Infinity') THEN double({text}) END""")


def whole_number(text: str) -> Column:
    """Parse a decimal string as a BIGINT, truncating toward zero; null on overflow.

    Truncation is done on the string because a double would round 2.99999999999999999 up.
    """
    mantissa = f"regexp_extract({text}, '([0-9.]+)')"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE), 0)"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    fraction_length = f"length(regexp_extract({mantissa}, '[.](.*)'))"
    integer_length = f"int(least(greatest(length({digits}) - {fraction_length} + {exponent}, 0), 20))"
    truncated = f"if(startswith(trim({text}), '-'), '-0', '0') || rpad({digits}, {integer_length}, '0')"
    return expr(f"""CASE WHEN NOT {text} RLIKE r'{_DECIMAL_NUMBER_PATTERN}' THEN NULL
            WHEN NOT {text} RLIKE '[.eE]' THEN try_cast({text} AS BIGINT)
            WHEN {text} IS NOT NULL THEN try_cast({truncated} AS BIGINT) END""")


def parse_unsigned_bigint(text: str, at_most: int = 18) -> Column:
    """Parse a string consisting only of 1 to `at_most` digits as a BIGINT."""
    return expr(
        rf"CASE WHEN {text} RLIKE r'\A\d{{1,{at_most}}}\z' THEN bigint({text}) END"
    )
