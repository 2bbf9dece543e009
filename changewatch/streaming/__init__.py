"""Structured Streaming jobs.

Each job streams an input table from ``source`` and stores its checkpoints, state and results under
``target``. Restarted with the same target, it resumes from its checkpoints. Input can arrive late or be
duplicated, so no job drops rows based on a watermark: a late row updates the results it affects.
Each ``*_sql`` module defines the expected final results of its sibling module in DuckDB SQL, for the tests.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's state update functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
