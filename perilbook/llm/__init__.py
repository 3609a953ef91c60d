"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they preserve all input rows and columns and add their own columns, replacing any of the same
name. Null text is treated as empty, and empty input produces empty output. Texts are processed whole,
whatever their length, so a task needs memory for a bounded chunk or several times its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
