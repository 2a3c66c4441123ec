"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface;
``martworks.llm.queries`` applies them to a folder of corpus tables
(``documents``, ``labels``, ``pages`` and ``embeddings``).
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks, so a cluster needs no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
