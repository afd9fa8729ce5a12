"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, ...) or a
``pages`` table, and a ``*_from_tables`` function that applies it to a folder of tables.

Functions that run inside tasks are sent along with the plan, so executors need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
