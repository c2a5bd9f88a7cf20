"""tidemark: change-data-capture processing on Spark DataFrames and Structured Streaming.

It turns table versions and change envelopes into flat changelog rows, frames
them as schema-registry Avro, reads and relays topic copies, decodes messages
under strict, dropping or annotating error policies, writes changelog tables and
per-window files, and rebuilds and audits table state from the changelog.

Functions of this package run inside Spark tasks (Arrow UDFs, mapInPandas), so
the package is pickled by value: executors do not need it installed.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = []
