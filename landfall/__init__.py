"""landfall: batch and streaming message ingestion on Spark DataFrames.

The library reads landed JSON-lines files, broker records and subscription
messages, decodes and validates the messages they carry, stamps each row with
the run that loaded it, and delivers the result to append-only tables, keyed
tables, text folders and message topics. Every operation is a plain function
over DataFrames or Columns, so jobs compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package that run on executors (pandas UDFs, partition
    # writers) are pickled with their code, so workers need no installed copy.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
