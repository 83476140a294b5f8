"""Operators that prepare a text corpus for training language models.

``language`` identifies languages, ``jaccard`` and ``substrings`` deduplicate documents and passages, and
``fingerprints`` computes their sketches. ``bpe`` and ``packing`` turn text into token sequences, ``chat`` formats
conversations, ``warc`` reads and writes web archives, ``sharding`` splits a corpus into balanced shards and ``search``
finds exact nearest neighbours. ``jobs`` applies these operators to the tables in a data directory.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it only needs to be installed on the driver, not on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
