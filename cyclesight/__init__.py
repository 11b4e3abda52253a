"""cyclesight: unsupervised anomaly detection on run-to-failure telemetry, on Spark.

Raw delivered text becomes a typed cycle table; cycles are labelled by
remaining useful life; informative sensors are selected; operating regimes
are found by k-means and sensors standardised within them; rolling features
are built per unit; isolation forests score rows per fleet, per bucket or per
unit; and detectors are compared by exact ROC-AUC, average precision and F1.
Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions of this package run inside Python workers (grouped pandas
    # maps).  Pickling them by value means executors need no installed copy.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
