"""Row keys: composite ``yyyyMMdd_id`` forecast keys and seeded hashes for random ordering."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, xxhash64

from tabloom.functions.dates import compact_date, format_compact_date

# Limit ids to 18 digits so they always fit in a bigint.
_KEY_PATTERN = r"\A([0-9]{8})_([0-9]{1,18})\z"


def compose_key(date: Column, entity_id: Column) -> Column:
    """Build a composite key from a target date and an id. Returns null if either is null."""
    return concat(format_compact_date(date), lit("_"), entity_id.cast("string"))


def split_key(key: Column) -> tuple[Column, Column]:
    """Parse a key into its target date and id. Both are null if malformed; an invalid date nulls only the date."""
    return compact_date(regexp_extract(key, _KEY_PATTERN, 1)), regexp_extract(
        key, _KEY_PATTERN, 2
    ).try_cast("bigint")


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash of the seed and column values that is deterministic across task retries."""
    return xxhash64(lit(seed), *columns)
