"""Schemas of the tables and connector rows the library reads and writes.

Schemas are fixed, never inferred: every reader takes one of these and every
table sink validates against its target.
"""

from pyspark.sql import types as T

# The append-only raw table, in the table's own column order.
RAW_TABLE = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("insertion_timestamp", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_TABLE.fields]

# One line of a landed text file.
TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])

# A broker record as the Kafka connector delivers it.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])
BROKER_COLUMNS = [f.name for f in BROKER_RECORD.fields]

# A message pulled from a subscription.
TOPIC_MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("payload", T.BinaryType()),
])

# A message handed to a topic publisher.
PUBLISHED_MESSAGE = T.StructType([
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])


def _keyed(value_column):
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField(value_column, T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("insertion_timestamp", T.TimestampType()),
        T.StructField("effective_timestamp", T.TimestampType()),
    ])


# The two keyed tables. Both are keyed by ``id``; no column is declared NOT NULL.
LEDGER = _keyed("account_id")
TRANSACTIONS = _keyed("asset")

# The keyed change log shared by both keyed tables.
MUTATION = T.StructType([
    T.StructField("_table", T.StringType()),
    T.StructField("_op", T.StringType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_set", T.ArrayType(T.StringType())),
    T.StructField("id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("insertion_timestamp", T.TimestampType()),
    T.StructField("effective_timestamp", T.TimestampType()),
    T.StructField("emitted_at", T.TimestampType()),
])
