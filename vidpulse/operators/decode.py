"""Topic decoding: raw-topic records to event rows, dead-letter records to dead-letter rows.

A record yields a row only when its text is exactly one JSON object. Keys match exactly;
a field of the wrong JSON type counts as missing and takes its default (0 or ''). There is
no revalidation: ``{}`` decodes to ``(0, 0, '', '', '')``. As in ingestion, rows are kept
through a generator, so each message is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import json_strict as J
from vidpulse.sources.tables import spread


def _int_field(obj: Column, name: str) -> Column:
    return F.coalesce(J.int64_or_null(F.variant_get(obj, f"$.{name}", "variant")), F.lit(0).cast("bigint"))


def _str_field(obj: Column, name: str) -> Column:
    return F.coalesce(J.string_or_null(F.variant_get(obj, f"$.{name}", "variant")), F.lit(""))


def with_document(records: DataFrame, text: str = "message") -> DataFrame:
    """Add ``_obj``: the record's JSON object, SQL NULL when it is not exactly one object.

    Records that have it already (from :func:`observe_drops`) aren't parsed again.
    """
    if "_obj" in records.columns:
        return records
    staged = spread(records).withColumn("_pair", J.wrapped_parse(F.col(text)))
    doc = J.single_document(F.col("_pair"))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    return staged.withColumn("_obj", F.when(is_object, doc)).drop("_pair")


def decode_raw(records: DataFrame, keep: tuple[str, ...] = ("topic_partition", "topic_offset")) -> DataFrame:
    """Raw-topic records -> ``keep`` columns plus the five event columns."""
    staged = with_document(records)
    obj = F.col("_obj")
    row = F.struct(_int_field(obj, "tsclient").alias("tsclient"), _int_field(obj, "tsserver").alias("tsserver"),
                   _str_field(obj, "sessid").alias("sessid"), _str_field(obj, "event").alias("event"),
                   _str_field(obj, "value").alias("value"))
    rows = F.when(obj.isNotNull(), F.array(row)).otherwise(F.array().cast(
        "array<struct<tsclient:bigint,tsserver:bigint,sessid:string,event:string,value:string>>"))
    return staged.select(*keep, F.inline(rows))


def decode_dlq(records: DataFrame, keep: tuple[str, ...] = ("topic_partition", "topic_offset")) -> DataFrame:
    """Dead-letter records -> ``keep`` columns plus the five dead-letter columns.

    The reason is the event name, else the session id; ``geoip`` and ``uadev`` events fill
    the client IP and device, placeholders stand in otherwise; the payload is the whole text.
    """
    staged = with_document(records)
    obj = F.col("_obj")
    event, sessid, value = _str_field(obj, "event"), _str_field(obj, "sessid"), _str_field(obj, "value")
    row = F.struct(
        _int_field(obj, "tsserver").alias("tsserver"),
        F.when(event == F.lit(C.CLIENT_IP_EVENT), value).otherwise(F.lit(C.GATEWAY_IP_PLACEHOLDER)).alias("gateway_ip"),
        F.when(event == F.lit(C.DEVICE_EVENT), value).otherwise(F.lit(C.UADEV_PLACEHOLDER)).alias("uadev"),
        F.when(event != F.lit(""), event).otherwise(sessid).alias("error_reason"),
        F.col("message").alias("raw_payload"))
    rows = F.when(obj.isNotNull(), F.array(row)).otherwise(F.array().cast(
        "array<struct<tsserver:bigint,gateway_ip:string,uadev:string,error_reason:string,raw_payload:string>>"))
    return staged.select(*keep, F.inline(rows))


def undecodable(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Records that are not exactly one JSON object, with their text unchanged."""
    staged = with_document(records)
    row = F.struct(F.col("message").alias("message"))
    rows = F.when(F.col("_obj").isNull(), F.array(row)).otherwise(F.array().cast("array<struct<message:string>>"))
    return staged.select(*keep, F.inline(rows))


def observe_drops(records: DataFrame, name: str):
    """Attach a metric counting records and undecodable ones; returns (DataFrame, Observation)."""
    from pyspark.sql import Observation

    obs = Observation(name)
    staged = with_document(records)
    observed = staged.observe(obs, F.count(F.lit(1)).alias("records"),
                              F.count_if(F.col("_obj").isNull()).alias("dropped"))
    return observed, obs


def specific_reasons(invalid_log: DataFrame) -> DataFrame:
    """Stored dead letters with the specific validation reason of the body they wrap.

    Gateway envelopes all carry the reason ``MALFORMED``; validating the wrapped body again
    recovers which check it failed. Rows that are not envelopes keep their stored reason.
    ``specific_reason`` is NULL for a wrapped body that passes validation.
    """
    from vidpulse.operators import ingest

    staged = with_document(invalid_log.withColumn("message", F.col("raw_payload")))
    obj = F.col("_obj")
    envelope = obj.isNotNull() & (_str_field(obj, "sessid") == F.lit(C.MALFORMED_SESSID)) & \
        (_str_field(obj, "event") == F.lit(C.MALFORMED_EVENT))
    bodies = staged.select("tsserver", "gateway_ip", "uadev", F.col("error_reason").alias("stored_reason"),
                           envelope.alias("is_envelope"),
                           F.when(envelope, _str_field(obj, "value")).otherwise(F.lit("")).alias("wrapped_body"))
    checked = ingest.validated(bodies, body="wrapped_body")
    return checked.select(
        "tsserver", "gateway_ip", "uadev", F.col("stored_reason").alias("error_reason"),
        F.when(F.col("is_envelope"), F.col("error_reason")).otherwise(F.col("stored_reason")).alias("specific_reason"))


def recovered_events(records: DataFrame, keep: tuple[str, ...] = ("topic_partition", "topic_offset")) -> DataFrame:
    """The good events of rejected bodies, read from the gateway's envelopes on the dead-letter topic.

    The gateway rejects a batch whole because of one bad event. Every item that would pass
    validation alone gives a row with its place in the body and the envelope's server time.
    """
    from vidpulse.operators import ingest

    staged = with_document(records)
    obj = F.col("_obj")
    envelope = obj.isNotNull() & (_str_field(obj, "sessid") == F.lit(C.MALFORMED_SESSID)) & \
        (_str_field(obj, "event") == F.lit(C.MALFORMED_EVENT))
    bodies = staged.select(*keep, _int_field(obj, "tsserver").alias("envelope_ms"),
                           F.when(envelope, _str_field(obj, "value")).otherwise(F.lit("")).alias("wrapped_body"))
    decoded = ingest.with_decoded_items(bodies, "wrapped_body")
    return decoded.select(*keep, F.inline(ingest.good_items(F.col("_decoded"), F.col("envelope_ms"))))


def topic_partition_lag(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition and broker hour: records and approximate broker-minus-server lag."""
    from vidpulse.functions import timeparts as TP

    rows = decode_raw(records, keep=("topic_partition", "broker_ms")).filter(F.col("tsserver") > 0)
    q = F.percentile_approx(F.col("broker_ms") - F.col("tsserver"), [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy("topic_partition", TP.ts_of(TP.floor_to(F.col("broker_ms"), C.HOUR_MS)).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return g.select("topic_partition", "hour", "records", F.col("q")[0].cast("bigint").alias("p50_lag_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_lag_ms"), F.col("q")[2].cast("bigint").alias("p99_lag_ms"))
