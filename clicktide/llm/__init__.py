"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only
the columns they specify, so other column names are unrestricted. Columns added by an operator
overwrite input columns of the same name.
"""

from pyspark import cloudpickle

import clicktide

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(clicktide)
