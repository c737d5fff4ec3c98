"""panelkit: entity-by-season panels on Spark.

Builds and profiles a player-season table (statistics, salaries, salary cap)
from landed feeds, with DataFrame operators that stay lazy and distributed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (pandas UDFs, mapInPandas functions) is
# shipped by value, so executors need PySpark but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
