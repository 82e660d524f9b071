"""A Spark data source that publishes (``payload``, ``attributes``) rows to a topic.

Register it once per session and write with the usual writer API, in batch
or streaming queries::

    register_topic_sink(spark)
    (messages.write.format("landfall_topic")
        .option("topic", "raw-messages")
        .option("client", encode_client_factory(make_client))
        .mode("append").save())

Each task opens its own client and hands it at most ``max_batch`` messages
per call (default 10). The client factory travels as a pickled option, so it
may be any function the caller defines. Publishing is at least once: a
retried task or micro-batch publishes again, with the same ids when the
messages carry ids derived from their content or position.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage

from landfall.sinks.publish import MAX_BATCH, send_messages

FORMAT = "landfall_topic"


def encode_client_factory(factory: Callable[[], object]) -> str:
    """A client factory as an option string for the ``client`` option."""
    return base64.b64encode(cloudpickle.dumps(factory)).decode("ascii")


def _decode_client_factory(text: str) -> Callable[[], object]:
    return cloudpickle.loads(base64.b64decode(text))


@dataclass
class PublishedCount(WriterCommitMessage):
    messages: int


class _TopicOptions:
    def __init__(self, options: dict[str, str]):
        self.topic = options["topic"]
        self.client = options["client"]
        self.max_batch = int(options.get("max_batch", MAX_BATCH))

    def write(self, iterator):
        sent = send_messages(iterator, self.topic, _decode_client_factory(self.client), self.max_batch)
        return PublishedCount(sent)


class _TopicWriter(_TopicOptions, DataSourceArrowWriter):
    pass


class _TopicStreamWriter(_TopicOptions, DataSourceStreamArrowWriter):
    def commit(self, messages, batchId):
        pass

    def abort(self, messages, batchId):
        pass


class TopicDataSource(DataSource):
    """Write-only data source: rows with ``payload`` (binary) and ``attributes`` (map)."""

    @classmethod
    def name(cls):
        return FORMAT

    def writer(self, schema, overwrite):
        return _TopicWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return _TopicStreamWriter(self.options)


def register_topic_sink(spark: SparkSession) -> None:
    """Make ``format("landfall_topic")`` available in ``spark``."""
    spark.dataSource.register(TopicDataSource)
