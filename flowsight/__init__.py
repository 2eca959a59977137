"""flowsight: network-flow analytics on Apache Spark.

Packet tables and capture files become two-way sessions, sessions become
behavioural features with rule labels, and the labelled flows are profiled
statistically and fed to tree classifiers that give every flow a risk level.
Every step is a DataFrame -> DataFrame function, so steps compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks are shipped with their code, so
# executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
