"""stratum: survey and panel analytics as Spark DataFrame operators.

The package decodes coded survey exports, harmonises and pools sources,
builds weighted tables and data-quality reports, runs statistical tests and
regressions, and trains, evaluates, audits and explains risk classifiers.

Layout:

- ``sources``   reading raw tables and writing result layers safely
- ``functions`` Column -> Column building blocks (decoding, bands, parsing)
- ``operators`` DataFrame -> DataFrame building blocks (tables, tests, models)
- ``plans``     end-to-end jobs over the raw survey tables
- ``streaming`` Structured Streaming jobs for arriving rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas) receive this package's functions by
# value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
