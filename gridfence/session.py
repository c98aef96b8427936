"""Spark session helpers and performance tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting that tunes execution without affecting results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, of a join side that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.gridfence.broadcastBytes", 64 * 1024 * 1024)

# Skew threshold: keys with fewer rows than this are never split across tasks.
HOT_KEY_ROWS = IntSetting("spark.gridfence.hotKeyRows", 100_000)

# Maximum number of geofences to inline in a plan as literals. Larger sets are joined as a table.
MAX_INLINE_FENCES = IntSetting("spark.gridfence.inlineFences", 1_000)

# Number of graph edges each task holds in memory when computing connected components.
EDGES_PER_TASK = IntSetting("spark.gridfence.edgesPerTask", 500_000)


def get_session(app_name: str = "gridfence") -> SparkSession:
    """Return the active session, or create one with the resources set by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
