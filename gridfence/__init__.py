"""Position enrichment and geofence reporting for GPS captures, on Apache Spark.

Devices belong to groups and report *captures*. Each capture has a coordinate *pair* (a British
National Grid easting and northing), and enrichment adds a *position* (a WGS84 latitude and
longitude). Reports then list the groups with captures inside a bounding box.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
