"""Jobs over topic messages with Avro payloads: decoding, re-encoding,
publishing with de-duplication of replays, and SQL functions over the
decoded names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import avro
from rivulet.functions.text import register_sql_functions, split_on_third as split_third
from rivulet.functions.text import suffix_concat as suffix
from rivulet.operators import windows
from rivulet.plans.common import table

NAME_TOPIC = "fname-records"
PROFILE_TOPIC = "user-profiles"
# Record schemas of the two topics, field by field in declared order.
NAME_RECORD = [("id", "int"), ("fname", "string")]
PROFILE_RECORD = [("name", "string"), ("favorite_number", ["int", "null"]),
                  ("favorite_color", ["string", "null"])]
TOPIC_RECORDS = {NAME_TOPIC: NAME_RECORD, PROFILE_TOPIC: PROFILE_RECORD}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Both topics decoded with their own record schema, in one pass.

    Adds ``_valid`` and the fields of both records (the other topic's fields
    are null).  Works on a batch or a streaming read of the messages.
    """
    known = messages.where(F.col("topic").isin(*TOPIC_RECORDS))
    return avro.with_decoded_by_key(known, "topic", "payload", TOPIC_RECORDS)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(table(spark, tables_dir, "topic_messages"))


DECODED_COLUMNS = ["message_id", "topic", "publish_time", "id", "fname", "name",
                   "favorite_number", "favorite_color"]


def decode_topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message of both topics with its record's fields."""
    return _decoded(spark, tables_dir).where("_valid").select(*DECODED_COLUMNS)


def undecodable_messages(decoded: DataFrame) -> DataFrame:
    """The quarantine output: messages whose payload does not decode."""
    return decoded.where(~F.col("_valid")).select("message_id", "topic", "payload")


def undecodable_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of both topics: messages whose payload is not exactly
    one record of their topic's schema."""
    return undecodable_messages(_decoded(spark, tables_dir))


def name_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable name-topic messages (replays included) as (message_id, id, fname)."""
    msgs = table(spark, tables_dir, "topic_messages").where(F.col("topic") == NAME_TOPIC)
    rec = avro.with_decoded_record(msgs, "payload", NAME_RECORD, "_rec")
    return rec.where(F.col("_rec").isNotNull()).select(
        "message_id", "publish_time", F.col("_rec.id").alias("id"), F.col("_rec.fname").alias("fname"))


def encode_profile_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded user profiles encoded back into Avro payloads."""
    msgs = table(spark, tables_dir, "topic_messages").where(F.col("topic") == PROFILE_TOPIC)
    rec = avro.with_decoded_record(msgs, "payload", PROFILE_RECORD, "_rec")
    valid = rec.where(F.col("_rec").isNotNull())
    return valid.select("message_id", avro.to_avro_record(F.col("_rec"), PROFILE_RECORD).alias("payload"))


def publish_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per (producer, sequence id): replays collapse to the
    earliest message id; equal payloads under other ids all stay.

    ``min_by`` over a struct is a partial aggregate, so a producer replaying
    a sequence many times never gathers its copies in one place.
    """
    msgs = table(spark, tables_dir, "topic_messages")
    first = msgs.groupBy("producer", "sequence_id").agg(
        F.min_by(F.struct("message_id", "topic", "publish_time", "payload"),
                 F.col("message_id")).alias("_m"))
    return first.select("producer", "sequence_id", "_m.message_id", "_m.topic", "_m.publish_time",
                        "_m.payload")


def suffix_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one- and two-argument suffix function on decoded names."""
    rec = name_records(spark, tables_dir)
    return rec.select("message_id", suffix(F.col("fname")).alias("one_arg"),
                      suffix(F.col("fname"), F.col("fname")).alias("two_arg"))


def split_on_third(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded name split on its own third character, joined laterally
    through the SQL table function."""
    register_sql_functions(spark)
    name_records(spark, tables_dir).createOrReplaceTempView("name_records")
    return spark.sql(SPLIT_ON_THIRD_SQL)


# The table function applied laterally to every decoded name record.
SPLIT_ON_THIRD_SQL = """
SELECT r.message_id, t.piece1, t.piece2
FROM name_records AS r, LATERAL split_on_third(r.fname) AS t
"""


def name_udf_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-argument suffix function in SQL, passed on as a view, then
    split on its third character."""
    register_sql_functions(spark)
    name_records(spark, tables_dir).createOrReplaceTempView("name_records")
    spark.sql("SELECT message_id, suffix_concat(fname, fname) AS s FROM name_records") \
         .createOrReplaceTempView("suffixed_names")
    return spark.sql(
        "SELECT r.message_id, t.piece1, t.piece2 "
        "FROM suffixed_names AS r, LATERAL split_on_third(r.s) AS t")


def name_udf_chain_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same chain with column functions instead of SQL functions."""
    rec = name_records(spark, tables_dir)
    first, second = split_third(suffix(F.col("fname"), F.col("fname")))
    return rec.select("message_id", first.alias("piece1"), second.alias("piece2"))


def name_id_sum_udaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name, the summing aggregate over ids (64-bit) and over the
    constant 1 (a count)."""
    rec = name_records(spark, tables_dir)
    return rec.groupBy("fname").agg(F.sum(F.col("id").cast("long")).alias("id_sum"),
                                    F.sum(F.lit(1).cast("long")).alias("cnt"))


def tumbling_name_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (id, name) in 10-second publish-time windows, in SQL."""
    name_records(spark, tables_dir).createOrReplaceTempView("name_records")
    return spark.sql(TUMBLING_NAME_COUNTS_SQL)


# Count per id and name in 10-second tumbling windows of publish time.
TUMBLING_NAME_COUNTS_SQL = """
SELECT id, fname, window.start AS window_start, window.end AS window_end, count(*) AS cnt
FROM name_records
GROUP BY id, fname, window(publish_time, '10 seconds')
"""


def tumbling_name_counts(records: DataFrame) -> DataFrame:
    """The same count with the DataFrame API (for streams of records)."""
    return windows.window_aggregate(records, ["id", "fname"], "publish_time", "10 seconds",
                                    [F.count(F.lit(1)).alias("cnt")])
