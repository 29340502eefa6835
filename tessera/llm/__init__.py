"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over any DataFrame;
:mod:`tessera.llm.jobs` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions with their code, so workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
