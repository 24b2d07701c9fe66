"""Request ingestion: admit, validate, stamp and split gateway requests.

A request carries a key digest and a body that must be a JSON array of event objects.
Validation is all-or-nothing: the first failing item rejects the whole request, and the
request then becomes a single dead letter. Everything here is a map-side projection or
generator over the request rows: no shuffle, one JSON parse per body.

Rows are kept or dropped through ``inline`` of a zero- or one-element array rather than
``filter``: a filter on a parsed value would be pushed below the projection and repeat the
parse, while a generator keeps the parse in a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import json_strict as J
from vidpulse.functions import timeparts as TP
from vidpulse.sources.tables import spread

ITEM_TYPE = "struct<tsclient:bigint,tsserver:bigint,sessid:string,event:string,value:string>"
_FIELDS = ("tsclient", "tsserver", "sessid", "event", "value")
_INT_FIELDS = ("tsclient", "tsserver")
# Characters removed around a client IP taken from X-Forwarded-For.
_SPACE_CHARS = " \t\n\r\f\u000b"
# Merged schema of a batch whose items only use the five lower-case keys with their exact
# JSON types (or null). Such a batch can be cast to typed structs in one step; any other
# batch takes the item-by-item path.
_FAST_FIELD = r"((tsclient|tsserver): (BIGINT|VOID)|(sessid|event|value): (STRING|VOID))"
FAST_BATCH_SCHEMA = rf"^ARRAY<(VOID|OBJECT<{_FAST_FIELD}(, {_FAST_FIELD})*>)>$"


def admitted(requests: DataFrame, *key_digests: str) -> DataFrame:
    """Requests presenting a key with one of these digests (default: the live key's).

    The comparison is exact; null and '' are refused.
    """
    accepted = [k for k in key_digests or (C.LIVE_KEY_DIGEST,) if k]
    return requests.filter(F.col("api_key_sha256").isin(accepted))


def is_admitted(col: Column | None = None) -> Column:
    key = F.col("api_key_sha256") if col is None else col
    return F.coalesce(key == F.lit(C.LIVE_KEY_DIGEST), F.lit(False))


def _lookup_fields(item: Column) -> Column:
    """Raw variant of each field: the exact key, else a key equal ignoring case.

    The object is cast to a map only for fields whose exact key is missing; ``coalesce``
    evaluates its fallback lazily.
    """
    obj = F.try_variant_get(item, "$", "map<string,variant>")

    def folded(name: str) -> Column:
        return F.try_element_at(F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(name))), F.lit(-1))

    shape_ok = F.is_variant_null(item) | F.coalesce(F.schema_of_variant(item).startswith("OBJECT"), F.lit(False))
    fields = [F.coalesce(F.variant_get(item, f"$.{name}", "variant"), folded(name)).alias(name) for name in _FIELDS]
    return F.struct(shape_ok.alias("shape_ok"), *fields)


def _typed_fields(raw: Column) -> Column:
    """Type-check the looked-up fields and apply the 0 / '' defaults."""
    ok = raw["shape_ok"]
    out = []
    for name in _FIELDS:
        v = raw[name]
        if name in _INT_FIELDS:
            ok = ok & J.is_int64_or_absent(v)
            out.append(F.coalesce(J.int64_or_null(v), F.lit(0).cast("bigint")).alias(name))
        else:
            ok = ok & J.is_string_or_absent(v)
            out.append(F.coalesce(J.string_or_null(v), F.lit("")).alias(name))
    return F.struct(ok.alias("ok"), *out)


def _with_defaults(x: Column) -> Column:
    """A typed item (or null item) with missing fields set to 0 or ''."""
    out = [F.lit(True).alias("ok")]
    for name in _FIELDS:
        default = F.lit(0).cast("bigint") if name in _INT_FIELDS else F.lit("")
        out.append(F.coalesce(x[name], default).alias(name))
    return F.struct(*out)


def _item_reason(x: Column) -> Column:
    return (F.when(x["tsclient"] <= 0, F.lit(C.REASON_INVALID_TSCLIENT))
            .when(x["sessid"] == "", F.lit(C.REASON_MISSING_SESSID))
            .when(x["event"] == "", F.lit(C.REASON_MISSING_EVENT))
            .when(x["value"] == "", F.lit(C.REASON_MISSING_VALUE)))


def with_decoded_items(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_decoded``: the items of each body with ``ok`` (well typed); null when it is not one JSON array or null."""
    staged = spread(requests).withColumn("_pair", J.wrapped_parse(F.col(body)))
    staged = staged.withColumn("_doc", J.single_document(F.col("_pair"))).drop("_pair")
    raw_items = F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    decoded_type = f"array<struct<ok:boolean,{ITEM_TYPE[7:-1]}>>"
    fast = F.coalesce(F.schema_of_variant(F.col("_doc")).rlike(FAST_BATCH_SCHEMA), F.lit(False))
    typed = F.transform(F.variant_get(F.col("_doc"), "$", f"array<{ITEM_TYPE}>"), _with_defaults)
    slow = F.transform(F.transform(raw_items, _lookup_fields), _typed_fields)
    return staged.withColumn(
        "_decoded",
        F.when(F.is_variant_null(F.col("_doc")), F.array().cast(decoded_type))
        .when(fast, typed)
        .otherwise(slow),
    ).drop("_doc")


def validated(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add the verdict on each body.

    Added columns: ``acceptable`` (the body is a well-typed batch, possibly failing later
    checks), ``valid``, ``error_reason`` (null when valid), ``event_count`` (items, 0 when
    malformed) and ``items`` (decoded items, empty when malformed).
    """
    staged = with_decoded_items(requests, body)
    acceptable = F.col("_decoded").isNotNull() & F.forall(F.col("_decoded"), lambda x: x["ok"])
    items = F.transform(F.col("_decoded"), lambda x: F.struct(*[x[n].alias(n) for n in _FIELDS]))
    staged = staged.withColumn("acceptable", F.coalesce(acceptable, F.lit(False))) \
        .withColumn("items", F.when(F.col("acceptable"), items).otherwise(F.array().cast(f"array<{ITEM_TYPE}>"))) \
        .drop("_decoded")
    reason = (F.when(~F.col("acceptable"), F.lit(C.REASON_MALFORMED_JSON))
              .when(F.size("items") == 0, F.lit(C.REASON_EMPTY_BATCH))
              .otherwise(F.get(F.array_compact(F.transform(F.col("items"), _item_reason)), 0)))
    return (staged.withColumn("error_reason", reason)
            .withColumn("valid", F.col("error_reason").isNull())
            .withColumn("event_count", F.size("items").cast("int")))


def request_validation(requests: DataFrame) -> DataFrame:
    """Per admitted request: valid, the first failing reason and the item count."""
    return validated(admitted(requests)).select("request_id", "valid", "error_reason", "event_count")


def good_items(decoded: Column, tsserver: Column) -> Column:
    """The items that would pass validation alone, with their place in the body, stamped with ``tsserver``."""
    def one(x, i):
        good = x["ok"] & _item_reason(x).isNull()
        return F.when(good, F.struct(i.cast("int").alias("event_index"), x["tsclient"].alias("tsclient"), tsserver.alias("tsserver"),
                                     *[x[n].alias(n) for n in ("sessid", "event", "value")]))
    return F.array_compact(F.transform(decoded, one))


def _indexed(items: Column, stamp: Column | None = None) -> Column:
    def one(x, i):
        fields = [i.cast("int").alias("event_index"), x["tsclient"].alias("tsclient"),
                  (x["tsserver"] if stamp is None else stamp).alias("tsserver"),
                  x["sessid"].alias("sessid"), x["event"].alias("event"), x["value"].alias("value")]
        return F.struct(*fields)
    return F.transform(items, one)


_EMPTY_INDEXED = ("array<struct<event_index:int,tsclient:bigint,tsserver:bigint,"
                  "sessid:string,event:string,value:string>>")


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Every item of every syntactically acceptable body, before field checks, no key check."""
    v = validated(requests)
    rows = F.when(F.col("acceptable"), _indexed(F.col("items"))).otherwise(F.array().cast(_EMPTY_INDEXED))
    return v.select("request_id", F.inline(rows))


def accepted_events(validated_requests: DataFrame) -> DataFrame:
    """One row per item of each valid request, ``tsserver`` stamped with the arrival time."""
    rows = F.when(F.col("valid"), _indexed(F.col("items"), F.col("received_ms"))) \
        .otherwise(F.array().cast(_EMPTY_INDEXED))
    return validated_requests.select("request_id", F.inline(rows))


def ingest_requests(requests: DataFrame) -> DataFrame:
    """Accepted events of admitted valid requests, in body order (``event_index`` from 0)."""
    return accepted_events(validated(admitted(requests)))


def envelope_struct(received_ms: Column, body: Column) -> Column:
    """The gateway's wrapped dead letter for a rejected body."""
    return F.struct(received_ms.alias("tsclient"), received_ms.alias("tsserver"),
                    F.lit(C.MALFORMED_SESSID).alias("sessid"), F.lit(C.MALFORMED_EVENT).alias("event"),
                    body.alias("value"))


def envelope_dead_letters(validated_requests: DataFrame) -> DataFrame:
    """One stored dead letter per invalid request, as the gateway's envelope yields it."""
    letter = F.struct(
        F.col("request_id"), F.col("received_ms").alias("tsserver"),
        F.lit(C.GATEWAY_IP_PLACEHOLDER).alias("gateway_ip"), F.lit(C.UADEV_PLACEHOLDER).alias("uadev"),
        F.lit(C.MALFORMED_EVENT).alias("error_reason"),
        F.to_json(envelope_struct(F.col("received_ms"), F.col("body"))).alias("raw_payload"))
    rows = F.when(~F.col("valid"), F.array(letter)).otherwise(F.array().cast(
        "array<struct<request_id:bigint,tsserver:bigint,gateway_ip:string,uadev:string,"
        "error_reason:string,raw_payload:string>>"))
    return validated_requests.select(F.inline(rows))


def client_ip(forwarded_for: Column) -> Column:
    """First entry of X-Forwarded-For with surrounding white space removed; '' when absent."""
    first = F.substring_index(forwarded_for, ",", 1)
    return F.coalesce(F.btrim(first, F.lit(_SPACE_CHARS)), F.lit(""))


def dead_letters_from_requests(requests: DataFrame) -> DataFrame:
    """Diagnostic dead letters for admitted invalid requests, with IP, agent and reason."""
    v = validated(admitted(requests))
    letter = F.struct(
        F.col("request_id"), F.col("received_ms").alias("tsserver"),
        client_ip(F.col("forwarded_for")).alias("gateway_ip"),
        F.coalesce(F.col("user_agent"), F.lit("")).alias("uadev"),
        F.col("error_reason"), F.col("body").alias("raw_payload"))
    rows = F.when(~F.col("valid"), F.array(letter)).otherwise(F.array().cast(
        "array<struct<request_id:bigint,tsserver:bigint,gateway_ip:string,uadev:string,"
        "error_reason:string,raw_payload:string>>"))
    return v.select(F.inline(rows))


def route_requests_to_topics(requests: DataFrame) -> DataFrame:
    """Topic messages: one per accepted event on 'raw', one envelope per rejected request on 'dlq'."""
    v = validated(admitted(requests))
    raw = F.transform(
        _indexed(F.col("items"), F.col("received_ms")),
        lambda x: F.struct(x["event_index"].alias("event_index"), F.lit("raw").alias("topic"),
                           x["tsclient"].alias("tsclient"), x["tsserver"].alias("tsserver"),
                           x["sessid"].alias("sessid"), x["event"].alias("event"), x["value"].alias("value")))
    env = envelope_struct(F.col("received_ms"), F.col("body"))
    dlq = F.array(F.struct(F.lit(0).alias("event_index"), F.lit("dlq").alias("topic"),
                           env["tsclient"].alias("tsclient"), env["tsserver"].alias("tsserver"),
                           env["sessid"].alias("sessid"), env["event"].alias("event"), env["value"].alias("value")))
    out = v.select("request_id", F.inline(F.when(F.col("valid"), raw).otherwise(dlq)))
    return out.withColumn("message", F.to_json(F.struct(*[F.col(c) for c in _FIELDS])))


def request_receipts(requests: DataFrame) -> DataFrame:
    """The gateway's answer per request: 401 for a bad key, else 202 with the events queued."""
    v = validated(requests)
    ok = is_admitted()
    return v.select(
        "request_id",
        F.when(ok, F.lit(202)).otherwise(F.lit(401)).cast("int").alias("status"),
        F.when(ok, F.lit("queued")).otherwise(F.lit("error")).alias("status_text"),
        F.when(~ok, F.lit(0)).when(F.col("valid"), F.col("event_count")).otherwise(F.lit(1))
        .cast("int").alias("event_count"))


def ingest_reconciliation(requests: DataFrame) -> DataFrame:
    """Every request accounted for: unauthorized, accepted with its events, or rejected."""
    v = validated(requests)
    ok = is_admitted()
    outcome = F.when(~ok, F.lit("unauthorized")).when(F.col("valid"), F.lit("accepted")).otherwise(F.lit("rejected"))
    return v.select(
        "request_id", outcome.alias("outcome"),
        F.when(ok & F.col("valid"), F.col("event_count")).otherwise(F.lit(0)).cast("int").alias("events_out"),
        F.when(ok & ~F.col("valid"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("dead_letters"))


def client_ip_volume(requests: DataFrame) -> DataFrame:
    """Admitted and rejected request counts per client IP (partial aggregation absorbs hot IPs)."""
    v = validated(admitted(requests))
    return (v.groupBy(client_ip(F.col("forwarded_for")).alias("client_ip"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(~F.col("valid")).alias("rejected"),
                 F.min("received_ms").alias("first_ms"), F.max("received_ms").alias("last_ms")))


def gateway_load_per_minute(requests: DataFrame) -> DataFrame:
    """Requests, admissions, rejections, events and body bytes per UTC minute of arrival."""
    v = validated(requests)
    ok = is_admitted()
    minute_ms = F.col("received_ms") - F.pmod(F.col("received_ms"), F.lit(60_000))
    return (v.groupBy(F.timestamp_millis(minute_ms).alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(ok).alias("admitted"),
                 F.count_if(ok & ~F.col("valid")).alias("rejected"),
                 F.coalesce(F.sum(F.when(ok & F.col("valid"), F.col("event_count"))), F.lit(0)).cast("bigint").alias("events"),
                 F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("body_bytes")))


def daily_api_key_usage(requests: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per UTC day of arrival and presented key: its requests, how they fared, and the clients that sent them.

    A key is accepted if its digest is among ``keys``. Bodies sent with other keys aren't parsed. A null
    digest and an empty one are two keys, never accepted.
    """
    accepted = F.coalesce(F.col("api_key_sha256").isin([k for k in keys if k]), F.lit(False))
    marked = requests.withColumn("accepted", accepted)
    v = validated(marked.withColumn("body", F.when(F.col("accepted"), F.col("body"))))
    day = F.to_date(TP.ts_of(F.col("received_ms"))).alias("metric_day")
    return v.groupBy(day, "api_key_sha256", "accepted").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("accepted") & ~F.col("valid")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted") & F.col("valid"), F.col("event_count"))), F.lit(0)).cast("bigint").alias("events"),
        F.count_distinct(client_ip(F.col("forwarded_for"))).alias("clients"), F.max("received_ms").alias("last_ms"))


def session_last_seen(requests: DataFrame) -> DataFrame:
    """Latest arrival and event count per session over every event of admitted valid requests."""
    events = ingest_requests(requests)
    return events.groupBy("sessid").agg(F.max("tsserver").alias("last_seen_ms"),
                                        F.count(F.lit(1)).alias("events"))


def request_session_last_seen(requests: DataFrame) -> DataFrame:
    """Registry keyed by the first item's session of each admitted valid request."""
    v = validated(admitted(requests))
    first = F.when(F.col("valid"), F.array(F.struct(F.get(F.col("items"), 0)["sessid"].alias("sessid"),
                                                    F.col("received_ms").alias("received_ms")))) \
        .otherwise(F.array().cast("array<struct<sessid:string,received_ms:bigint>>"))
    return (v.select(F.inline(first)).groupBy("sessid")
            .agg(F.max("received_ms").alias("last_seen_ms"), F.count(F.lit(1)).alias("requests")))


def active_sessions(requests: DataFrame, now_ms: int, window_ms: int) -> DataFrame:
    """Sessions last seen in ``(now_ms - window_ms, now_ms]`` among requests received by ``now_ms``."""
    recent = (F.col("received_ms") <= F.lit(now_ms)) & (F.col("received_ms") > F.lit(now_ms - window_ms))
    seen = session_last_seen(requests.filter(recent))  # older bodies can't change the answer and aren't parsed
    return seen.filter(F.col("last_seen_ms") > F.lit(now_ms - window_ms)).select("sessid", "last_seen_ms")


def request_retry_report(requests: DataFrame) -> DataFrame:
    """Bodies an admitted client IP sent more than once: client retries and replays.

    Bodies are grouped by their SHA-256 digest, so the shuffle carries 64 characters per
    body instead of the body; partial aggregation absorbs a hot sender.
    """
    a = admitted(requests).select(client_ip(F.col("forwarded_for")).alias("client_ip"),
                                  F.sha2(F.col("body"), 256).alias("body_sha256"), "request_id", "received_ms")
    g = a.groupBy("client_ip", "body_sha256").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("received_ms", "request_id")).alias("first"),
        F.max("received_ms").alias("last_ms"))
    return g.filter(F.col("requests") > 1).select(
        "client_ip", "body_sha256", "requests", F.col("first")["request_id"].alias("first_request_id"),
        F.col("first")["received_ms"].alias("first_ms"), "last_ms",
        (F.col("last_ms") - F.col("first")["received_ms"]).alias("span_ms"))
