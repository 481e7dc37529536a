"""Operators that turn raw web pages and documents into training data for language models.

Document tables have an integer `doc_id` and a `text` column; page tables have `page_id`, `url` and `html`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
