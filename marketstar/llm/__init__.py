"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages):
line-first quality rules, exact and near-duplicate detection, line and passage
de-duplication, toxicity scoring, main-text extraction, personal-data search,
source mixing and subword encoding. ``queries`` applies them to the standard
tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
