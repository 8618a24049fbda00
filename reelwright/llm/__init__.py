"""Operators that turn raw web text into training data for language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``; page operators read
``page_id``, ``url`` and ``html``; mining operators read ``vec_id``, ``embedding`` and ``label``. Operators
that score or classify rows return one narrow row per input row and ignore all other columns. Operators
that filter or repeat rows preserve all input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
