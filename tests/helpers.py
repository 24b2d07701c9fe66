import datetime as dt

EVENT_SCHEMA = "tsclient bigint, tsserver bigint, sessid string, event string, value string"


def ms(text: str) -> int:
    """Epoch ms of an ISO UTC time such as '2026-05-10T10:58:58'."""
    t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def events(spark, rows, server_lag_ms: int = 500):
    """Event-log rows from (iso time or ms, sessid, event, value) tuples."""
    out = []
    for t, sessid, event, value in rows:
        tc = ms(t) if isinstance(t, str) else t
        out.append((tc, tc + server_lag_ms, sessid, event, value))
    return spark.createDataFrame(out, EVENT_SCHEMA)


def rows_as_dicts(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]
