"""Clean raw property listings for modelling, parsing numeric values that are encoded as Japanese text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.labels import era_to_age, quarter_to_number, recode_numeric
from tabloom.operators.columns import mark_categorical, text_columns
from tabloom.operators.profile import describe_text, drop_empty_columns, null_counts
from tabloom.plans import job
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import read_table

ID, LABEL = "listing_id", "price_log"

# property_kind is constant and municipality duplicates municipality_code. The rest are empty for apartments.
UNUSED_COLUMNS = (
    "property_kind",
    "municipality",
    "area_class",
    "land_shape",
    "frontage",
)

# Map each range label to its midpoint, or to its lower bound if the range is open-ended.
STATION_MINUTES = {"30分?60分": 45, "1H?1H30": 75, "1H30?2H": 105, "2H?": 120}
AREA_M2 = {"2000㎡以上": 2000}

BASE_YEAR = 2024


def clean_listings(listings: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Drop unused columns, parse the four text-encoded numeric columns, and mark other text columns as categorical."""
    numeric_columns = {
        "station_minutes": recode_numeric(col("station_minutes"), STATION_MINUTES),
        "area_m2": recode_numeric(col("area_m2"), AREA_M2),
        "built_year": era_to_age(col("built_year"), base_year),
        "trade_period": quarter_to_number(col("trade_period")),
    }
    cleaned = (
        listings.drop(*UNUSED_COLUMNS)
        .withColumns(numeric_columns)
        .withColumnRenamed("built_year", "building_age")
    )
    return mark_categorical(cleaned, text_columns(cleaned))


@job
def listing_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the listings, converting minutes to the station, area, building age and sale quarter to numbers."""
    return clean_listings(read_table(spark, input_dir, "listings"))


@job
def listing_empty_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per column, and write ``pruned_listings`` with the all-null columns dropped."""
    listings = read_table(spark, input_dir, "listings")
    counts = stage(null_counts(listings))
    pruned = drop_empty_columns(listings, counts)
    # Fall back to the ID column because Parquet cannot store a table with no columns.
    OutputFolder(spark, output_dir).table(
        "pruned_listings", pruned if pruned.columns else listings.select(ID)
    )
    return counts.withColumn("is_dropped", col("n_missing") == col("n_rows"))


@job
def listing_text_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each text column of the raw listings: count, distinct count and most frequent value."""
    return describe_text(read_table(spark, input_dir, "listings"))
