"""Parse and check model replies with column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions import strip_ws

# Reply line tags, in the order they are tried.
TAGS = (("why", "WHY:"), ("fix", "FIX:"), ("metric", "METRIC:"))

# Request fields an explanation call must carry, in reporting order.
REQUEST_FIELDS = ("channel", "n", "activation_rate", "drop_step", "drop_pct", "tier", "evidence_bullets")


def parse_reply(reply: Column) -> Column:
    """Struct of ``why``, ``fix`` and ``metric`` parsed from a reply.

    The reply is stripped and split at line feeds.  A line counts for a tag
    when it starts exactly with it; the last such line wins, every copy of
    the tag is removed from it and the rest is stripped.  A tag never seen is
    NULL; other lines, continuation lines included, are ignored.
    """
    lines = F.split(strip_ws(reply), "\n")

    def part(tag: str) -> Column:
        last = F.try_element_at(F.filter(lines, lambda line: line.startswith(tag)), F.lit(-1))
        return strip_ws(F.replace(last, F.lit(tag), F.lit("")))

    return F.struct(*[part(tag).alias(name) for name, tag in TAGS])


def parse_explanations(calls: DataFrame) -> DataFrame:
    """WHY / FIX / METRIC of every call that got a reply."""
    parsed = calls.filter(F.col("reply").isNotNull()).select("call_id", parse_reply(F.col("reply")).alias("p"))
    return parsed.select("call_id", "p.why", "p.fix", "p.metric")


def validate_explanations(calls: DataFrame) -> DataFrame:
    """Missing request fields and a status per call.

    ``missing_fields`` if a request field is NULL (an empty bullet list is
    present), else ``call_failed`` when the call errored or has no reply, else
    ``incomplete_reply`` when a part is absent (an empty part is present),
    else ``ok``.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in REQUEST_FIELDS]))
    p = parse_reply(F.col("reply"))
    incomplete = p["why"].isNull() | p["fix"].isNull() | p["metric"].isNull()
    status = (
        F.when(F.size(missing) > 0, "missing_fields")
        .when(F.col("error").isNotNull() | F.col("reply").isNull(), "call_failed")
        .when(incomplete, "incomplete_reply")
        .otherwise("ok")
    )
    return calls.select(
        "call_id",
        missing.alias("missing_fields"),
        F.when(F.size(missing) > 0, F.concat_ws(", ", missing)).alias("missing_text"),
        status.alias("status"),
    )


def latest_explanations(calls: DataFrame) -> DataFrame:
    """Per channel, the parsed reply of its latest answered call.

    Latest is the greatest ``requested_at`` (a missing time counts as the
    earliest), then the greatest ``call_id``.  The choice is made with hash
    aggregates over those fixed-width columns (partial before the shuffle, so
    a channel with many calls never gathers them in one task); the reply text
    is read only for the chosen calls, never carried through a sort.
    """
    answered = calls.filter(F.col("channel").isNotNull() & F.col("reply").isNotNull()).select(
        "channel", "requested_at", "call_id", "reply"
    )
    keys = answered.select("channel", "requested_at", "call_id")
    latest_time = keys.groupBy("channel").agg(F.max("requested_at").alias("_t"))
    at_latest = keys.join(latest_time, "channel").filter(F.col("requested_at").eqNullSafe(F.col("_t")))
    chosen = at_latest.groupBy("channel").agg(F.max("call_id").alias("call_id"))
    latest = answered.join(chosen, ["channel", "call_id"], "left_semi")
    return latest.select("channel", parse_reply(F.col("reply")).alias("p")).select(
        "channel", "p.why", "p.fix", "p.metric"
    )
