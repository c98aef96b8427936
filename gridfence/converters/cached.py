"""Cache conversions across runs to avoid converting the same pair again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridfence.converters.base import Converter, convert_pairs, succeeded
from gridfence.functions.grid import PAIR_COLUMNS
from gridfence.functions.positions import POSITION_COLUMNS
from gridfence.sources.scratch import materialize
from gridfence.sources.tables import Table

CACHE_SCHEMA = "easting bigint, northing bigint, latitude double, longitude double, added_in_run int"


def cached_converter(converter: Converter, cache: Table, run_no: int) -> Converter:
    """Wrap a converter in a read-through cache that stores only successful conversions."""

    def convert(pairs: DataFrame) -> DataFrame:
        cache_entries = cache.read().select(
            *PAIR_COLUMNS, *POSITION_COLUMNS, lit(True).alias("cached")
        )
        joined = materialize(pairs.join(cache_entries, PAIR_COLUMNS, "left"))
        cache_misses = joined.filter(col("cached").isNull()).select(*pairs.columns)
        converted = materialize(convert_pairs(cache_misses, converter))
        cache.append(
            converted.filter(succeeded()).withColumn("added_in_run", lit(run_no))
        )
        return converted.unionByName(joined.filter("cached"), allowMissingColumns=True)

    return convert
