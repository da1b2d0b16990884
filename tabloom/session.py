"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_MEMORY = "6g"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen would exceed on wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing a Python call site for every column expression slows down plan construction for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tabloom",
    *,
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session on the configured cluster, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores:
        local_settings = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.memory": LOCAL_MEMORY,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
