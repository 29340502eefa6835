"""tessera: profiling, feature preparation, classification and evaluation of
labelled tables on Spark.

Operators live in :mod:`tessera.operators` and work on any DataFrame; the
student-intake jobs built from them live in :mod:`tessera.plans` and
:mod:`tessera.streaming`.
"""

__version__ = "0.1.0"
