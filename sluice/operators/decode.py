"""Decode landed topic rows and collapse redelivered copies.

A message is one (kafka_partition, kafka_offset). Redelivered copies are
identical rows, so decoding is the same for every copy: the jobs decode first,
keep only the narrow columns they need, and only then drop duplicates. That
keeps the raw JSON text (with kilobyte-sized unknown fields) out of the
deduplication shuffle, which is hash-partitioned on the message coordinates
and therefore even, however skewed users are. Filters on decoded values run
right after the dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.json_decode import decode_json_columns
from sluice.schemas import ORDER_COLUMNS, ORDER_WIRE_FIELDS, PAYMENT_COLUMNS, PAYMENT_WIRE_FIELDS

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ORDER_FIELDS = ["order_id", "user_id", "province", "amount", "ts"]
PAYMENT_FIELDS = ["user_id", "amount", "ip", "country", "event_time"]


_RAW = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]


def decode_orders(topic: DataFrame) -> DataFrame:
    """Every topic row (copies included) with decoded order fields, ``valid`` and ``error``."""
    return decode_json_columns(topic.select(*_RAW), "value", ORDER_WIRE_FIELDS, ORDER_COLUMNS)


def decode_payments(topic: DataFrame) -> DataFrame:
    """Every topic row (copies included) with decoded payment fields, ``valid`` and ``error``."""
    return decode_json_columns(topic.select(*_RAW), "value", PAYMENT_WIRE_FIELDS, PAYMENT_COLUMNS)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset): redelivered copies count once.

    Deduplicating by the message key (not by the whole row) keeps the
    aggregate a barrier for filters on decoded columns: a filter on a grouping
    key would be pushed below it and inline the decode expression.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def order_decode_table(topic: DataFrame) -> DataFrame:
    """One decoded row per order message, valid or not."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", *ORDER_FIELDS, "valid", "error"]
    return distinct_messages(decode_orders(topic).select(*cols))


def payment_decode_table(topic: DataFrame) -> DataFrame:
    """One decoded row per payment message, valid or not."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", *PAYMENT_FIELDS, "valid", "error"]
    return distinct_messages(decode_payments(topic).select(*cols))


def _dedupe_then_filter(decoded: DataFrame, columns: list[str],
                        where: F.Column | None, where_columns: list[str]) -> DataFrame:
    # The dedup aggregate is also an optimizer barrier: a filter on decoded
    # columns placed below it would be pushed into the scan with the whole
    # decode expression inlined, re-parsing the JSON once per reference.
    carried = list(dict.fromkeys([*columns, "valid", *where_columns]))
    df = distinct_messages(decoded.select(*carried)).where(F.col("valid"))
    if where is not None:
        df = df.where(where)
    return df.select(*columns)


def valid_orders(topic: DataFrame, columns: list[str] | None = None,
                 where: F.Column | None = None, where_columns: list[str] = ("amount",)
                 ) -> DataFrame:
    """Distinct valid order messages, narrowed to ``columns`` before the dedup shuffle.

    ``where`` (over ``where_columns``) keeps only matching messages.
    """
    cols = columns or ["kafka_partition", "kafka_offset", "kafka_ts", *ORDER_FIELDS]
    return _dedupe_then_filter(decode_orders(topic), cols, where,
                               list(where_columns) if where is not None else [])


def valid_payments(topic: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid payment messages, narrowed before the dedup shuffle."""
    cols = columns or ["kafka_partition", "kafka_offset", "kafka_ts", *PAYMENT_FIELDS,
                       "amount_exact"]
    return _dedupe_then_filter(decode_payments(topic), cols, None, [])


def quarantine(decoded: DataFrame) -> DataFrame:
    """Distinct invalid messages with their raw key and value, for inspection and replay."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "error"]
    return distinct_messages(decoded.select(*cols, "valid")).where(~F.col("valid")).select(*cols)
