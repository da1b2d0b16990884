"""Parse range, Japanese era year and quarter labels into numbers. Unrecognised labels return null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate, when

from tabloom.functions.literals import lookup_number

# The calendar year before each era's first year.
ERA_OFFSETS = {"昭和": 1925, "平成": 1988, "令和": 2018}
# The "pre-war" label maps to the year the war ended.
PRE_WAR, PRE_WAR_YEAR = "戦前", 1945
# Fraction of the year elapsed at each quarter end. Q4 stays below 1 to avoid rolling over into the next year.
QUARTER_FRACTIONS = {"１": 0.25, "２": 0.50, "３": 0.75, "４": 0.99}

_PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"
_ERA_YEAR = rf"\A({'|'.join(ERA_OFFSETS)})([0-9]{{1,2}}|元)年\z"
_QUARTER = r"\A([0-9]{4})年第([１-４])四半期\z"


def recode_numeric(text: Column, range_values: Mapping[str, float]) -> Column:
    """Cast plain decimal strings to double and map range labels to numbers using ``range_values``."""
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).otherwise(
        lookup_number(text, range_values)
    )


def era_to_age(text: Column, base_year: int) -> Column:
    """Convert an era year, such as ``平成10年`` or ``令和元年`` (year 1), to an age as of ``base_year``."""
    offset = lookup_number(regexp_extract(text, _ERA_YEAR, 1), ERA_OFFSETS)
    year_of_era = translate(regexp_extract(text, _ERA_YEAR, 2), "元", "1").try_cast(
        "int"
    )
    return base_year - when(text == PRE_WAR, PRE_WAR_YEAR).otherwise(
        offset + year_of_era
    )


def quarter_to_number(text: Column) -> Column:
    """Convert a quarter label such as ``2019年第１四半期`` to a fractional year."""
    year = regexp_extract(text, _QUARTER, 1).try_cast("int")
    return year + lookup_number(regexp_extract(text, _QUARTER, 2), QUARTER_FRACTIONS)
