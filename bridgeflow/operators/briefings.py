"""Daily briefings: request resolution, routing, payloads, snapshots, text and outbox.

A briefing target is a (day, chain).  Its route is ``anomaly`` when the day has a
flagged bridge, else ``no_anomaly``.  Everything that the single-request service did
with lists in memory is a column here: ordered evidence arrays built with
``collect_list`` over rows that are ranked and limited first, so no group grows with
the raw data (at most 200 evidence rows, 20 top flows, and one contrast row per
bridge-token pair of the day).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow import DEFAULT_CHAIN, DEFAULT_ZONE
from bridgeflow.functions.keccak import keccak256_hex
from bridgeflow.functions.text import is_blank, strip_unicode
from bridgeflow.functions.time import local_day
from bridgeflow.operators import anomalies, contrast
from bridgeflow.schemas import CONTRAST_COLUMNS, EVIDENCE_COLUMNS, MONEY

ANOMALY = "anomaly"
NO_ANOMALY = "no_anomaly"

MAX_BRIDGES = 12
MAX_EVIDENCE = 200
PAYLOAD_EVIDENCE = 100
FALLBACK_ROWS = 20
TEMPLATE_ROWS = 5
# An anomaly score looks back this far; the contrast with earlier days needs 7 of them.
SCORE_DAYS = 30
SNAPSHOT_CHARS = 900_000
MESSAGE_CHARS = 3_900

TEMPLATE_MODEL = "template"
# Fixed phrases of the fallback briefing text.
ANOMALY_CONCLUSION = "Anomaly detected but model failed (fallback)"
CALM_CONCLUSION = "No significant anomaly"
ACTION_LINE = "Action: keep watching major bridges/tokens; set threshold alerts for large addresses."

JSON_OPTIONS = {"ignoreNullFields": "false"}
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def resolve_requests(requests: DataFrame, zone: str = DEFAULT_ZONE,
                     default_chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Day and chain of each request, with the service defaults applied.

    Chain: lower-cased (not trimmed), ``default_chain`` when NULL or empty.  Day: the
    local day before the local day of ``received_at`` when NULL or empty, else the text
    must be exactly ``yyyy-mm-dd``; otherwise status ``bad_day`` and a NULL day.
    """
    raw_day, raw_chain = F.col("day"), F.col("chain")
    chain = F.when(raw_chain.isNull() | (raw_chain == F.lit("")), F.lit(default_chain)).otherwise(
        F.lower(raw_chain))
    yesterday = F.date_sub(local_day(F.col("received_at"), zone), 1)
    parsed = F.when(raw_day.rlike(_ISO_DAY), F.try_to_date(raw_day, "yyyy-MM-dd"))
    day = F.when(raw_day.isNull() | (raw_day == F.lit("")), yesterday).otherwise(parsed)
    resolved = requests.select("request_id", "received_at", day.alias("day"), chain.alias("chain"))
    return resolved.withColumn(
        "status", F.when(F.col("day").isNull(), F.lit("bad_day")).otherwise(F.lit("ok"))
    )


def briefing_targets(resolved: DataFrame) -> DataFrame:
    """Distinct (day, chain) of the requests that resolved."""
    return resolved.where(F.col("status") == "ok").select("day", "chain").distinct()


def flows_for_targets(flows: DataFrame, targets: DataFrame, history: int = SCORE_DAYS) -> DataFrame:
    """The flows that briefings of ``targets`` need: from ``history`` days before the first
    target day to the last one.

    The bounds are literals, so a stored flow table is read from those days' folders only.
    """
    start, end = target_span(targets, history)
    return flows.where(F.col("day").between(F.lit(start), F.lit(end)))


def target_span(targets: DataFrame, history: int = SCORE_DAYS) -> tuple[dt.date | None, dt.date | None]:
    """First and last day that briefings of ``targets`` need, or twice None without targets."""
    return tuple(targets.agg(F.date_sub(F.min("day"), history), F.max("day")).first())


def _ordered(rows: DataFrame, order_col: str, columns: list[str], name: str) -> DataFrame:
    """Per (day, chain), the rows as an array of structs sorted by ``order_col``."""
    packed = rows.groupBy("day", "chain").agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"),
                                             F.struct(*columns).alias("row")))).alias("items")
    )
    return packed.select("day", "chain", F.transform("items", lambda x: x["row"]).alias(name))


def briefing_context(flows: DataFrame, scores: DataFrame | None, targets: DataFrame) -> DataFrame:
    """Per target: route, flagged bridges, evidence, contrast rows and top flows.

    ``scores`` of ``None`` means no anomaly view is available: every target is routed
    to ``no_anomaly``.
    """
    targets = targets.select("day", "chain").distinct()
    keys = ["day", "chain"]
    if scores is not None:
        flagged = anomalies.anomalous_bridges(scores, MAX_BRIDGES).join(targets, keys, "left_semi")
        bridges = _ordered(flagged, "rank", ["bridge"], "bridge_rows").select(
            *keys, F.transform("bridge_rows", lambda r: r["bridge"]).alias("anomaly_bridges"))
        evidence = _ordered(
            anomalies.flow_evidence(flows, flagged, MAX_EVIDENCE), "rank", EVIDENCE_COLUMNS, "evidence")
    top = _ordered(
        anomalies.top_flows(flows.join(targets, keys, "left_semi"), FALLBACK_ROWS),
        "rank", EVIDENCE_COLUMNS, "top")
    report = _ordered(
        contrast.contrast_report(flows, targets), "position", CONTRAST_COLUMNS, "contrast")
    ctx = targets.join(report, keys, "left").join(top, keys, "left")
    if scores is not None:
        ctx = ctx.join(bridges, keys, "left").join(evidence, keys, "left")
    else:
        ctx = ctx.withColumn("anomaly_bridges", F.lit(None).cast("array<string>")).withColumn(
            "evidence", F.lit(None).cast(top.schema["top"].dataType))
    empty = F.array()
    route = F.when(F.size(F.coalesce("anomaly_bridges", empty)) > 0, F.lit(ANOMALY)).otherwise(
        F.lit(NO_ANOMALY))
    return ctx.select(
        *keys, route.alias("route"),
        F.coalesce("anomaly_bridges", F.array().cast("array<string>")).alias("anomaly_bridges"),
        F.coalesce("evidence", F.array().cast(ctx.schema["top"].dataType)).alias("evidence"),
        F.coalesce("contrast", F.array().cast(ctx.schema["contrast"].dataType)).alias("contrast"),
        F.coalesce("top", F.array().cast(ctx.schema["top"].dataType)).alias("top"),
    )


def model_payloads(context: DataFrame) -> DataFrame:
    """The JSON object sent to the language model for each target."""
    date = F.col("day").cast("string").alias("date")
    anomaly = F.to_json(F.struct(
        date, F.col("chain"),
        F.slice("anomaly_bridges", 1, MAX_BRIDGES).alias("anomaly_bridges"),
        F.slice("evidence", 1, PAYLOAD_EVIDENCE).alias("evidence"),
    ), JSON_OPTIONS)
    calm = F.to_json(F.struct(date, F.col("chain"), F.col("contrast")), JSON_OPTIONS)
    payload = F.when(F.col("route") == ANOMALY, anomaly).otherwise(calm)
    return context.select("day", "chain", "route", payload.alias("payload"))


def _snapshot() -> tuple[Column, Column]:
    """The evidence snapshot, cut to 900,000 characters, and how many rows it was made of."""
    anomaly = F.col("route") == ANOMALY
    rows = F.when(anomaly, F.size("evidence")).otherwise(F.size("contrast")).cast("long")
    text = F.when(anomaly, F.to_json("evidence", JSON_OPTIONS)).otherwise(
        F.to_json("contrast", JSON_OPTIONS))
    return F.substring(text, 1, SNAPSHOT_CHARS).alias("snapshot_json"), rows.alias("snapshot_rows")


def briefing_inputs(context: DataFrame) -> DataFrame:
    """The evidence snapshot stored with each briefing."""
    return context.select("day", "chain", "route", *_snapshot())


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("None"))


def _template() -> Column:
    """Header, conclusion, up to five flow lines and action."""
    anomaly = F.col("route") == ANOMALY
    rows = F.slice(F.when(anomaly, F.col("evidence")).otherwise(F.col("top")), 1, TEMPLATE_ROWS)

    def line(r: Column) -> Column:
        return F.concat(
            F.lit("- "), _text(r["chain"]), F.lit("/"), _text(r["bridge"]), F.lit(" "),
            _text(r["token_symbol"]), F.lit(": net≈"), _text(r["net_usd"]), F.lit(", tx="),
            _text(r["tx_count"]), F.lit(", wallets="), _text(r["unique_wallets"]),
        )

    body = F.when(F.size(rows) > 0, F.concat(F.lit("Top flows:\n"), F.array_join(F.transform(rows, line), "\n"))
                  ).otherwise(F.lit("Top flows: none."))
    conclusion = F.when(anomaly, F.lit(ANOMALY_CONCLUSION)).otherwise(F.lit(CALM_CONCLUSION))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("[Cross-Chain Flow Briefing | "), F.col("day").cast("string"), F.lit("]")),
        F.concat(F.lit("Conclusion: "), conclusion, F.lit(".")),
        body,
        F.lit(ACTION_LINE),
    ).alias("summary")


def template_summaries(context: DataFrame) -> DataFrame:
    """Deterministic fallback text of each target."""
    return context.select("day", "chain", "route", _template())


def latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Per (day, chain), the latest response whose stripped text is nonempty."""
    usable = responses.where(~is_blank(F.col("text")))
    return usable.groupBy("day", "chain").agg(
        F.max_by(F.struct(strip_unicode(F.col("text")).alias("text"), F.col("model")),
                 F.struct("received_at", "response_id")).alias("pick")
    ).select("day", "chain", F.col("pick.text").alias("text"), F.col("pick.model").alias("model"))


def resolve_briefings(context: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Model text when usable, else the template; with fallback flag, reason and snapshot."""
    keys = ["day", "chain"]
    base = context.select(*keys, "route", *_snapshot(), _template())
    if responses is not None:
        base = base.join(latest_usable_responses(responses), keys, "left")
    else:
        base = base.withColumn("text", F.lit(None).cast("string")).withColumn(
            "model", F.lit(None).cast("string"))
    fallback = F.col("text").isNull()
    anomaly = F.col("route") == ANOMALY
    reason = (F.when(anomaly & ~fallback, F.lit(""))
              .when(anomaly, F.lit("model_failed"))
              .when(~fallback, F.lit("no_anomaly"))
              .otherwise(F.lit("no_anomaly_fallback")))
    return base.select(
        "day", "chain", "route",
        F.when(fallback, F.lit(TEMPLATE_MODEL)).otherwise(F.col("model")).alias("model"),
        F.when(fallback, F.col("summary")).otherwise(F.col("text")).alias("summary_text"),
        F.col("snapshot_json").alias("source_rows_json"),
        fallback.alias("fallback"),
        reason.alias("reason"),
        F.col("snapshot_rows").alias("rows"),
    )


def notification_outbox(briefings: DataFrame, send_on_fallback: bool = False) -> DataFrame:
    """Messages due for the chat channel, cut to 3,900 characters."""
    due = briefings if send_on_fallback else briefings.where(~F.col("fallback"))
    return due.select(
        "day", "chain", F.substring("summary_text", 1, MESSAGE_CHARS).alias("message"), "fallback"
    )


def stored_briefings(archive: DataFrame, default_chain: str = DEFAULT_CHAIN) -> DataFrame:
    """The briefing store as kept so far: one row per (day, chain), the latest stored.

    Older rows without a chain belong to ``default_chain``.
    """
    keyed = archive.withColumn("chain", F.coalesce("chain", F.lit(default_chain)))
    latest = Window.partitionBy("day", "chain").orderBy(F.col("created_at").desc())
    return keyed.withColumn("n", F.row_number().over(latest)).where(F.col("n") == 1).select(
        "day", "chain", "model", "summary_text", "source_rows_json", "created_at",
        F.lit(None).cast("boolean").alias("fallback"),
    )


def briefing_updates(briefings: DataFrame, now) -> DataFrame:
    """Resolved briefings as store rows stamped with the run time ``now``."""
    return briefings.select(
        "day", "chain", "model", "summary_text", "source_rows_json",
        F.lit(now).cast("timestamp").alias("created_at"), "fallback",
    )


def _json_string(text: Column) -> Column:
    """``text`` as a JSON string: quotes, backslashes and control characters are escaped."""
    for char in ["\\", '"', *map(chr, range(32))]:
        text = F.replace(text, F.lit(char), F.lit(json.dumps(char)[1:-1]))
    return F.concat(F.lit('"'), text, F.lit('"'))


def evidence_snapshots(evidence: DataFrame) -> DataFrame:
    """Each day and chain's evidence rows as the JSON text that is stored with a briefing.

    Amounts are strings with two decimals, so the text, and with it the digest, doesn't
    depend on how a reader prints numbers.  ``evidence`` has at most 200 ranked rows per
    day and chain.
    """
    kinds = dict(evidence.dtypes)
    values = [F.col(c).cast("string") if kinds[c] == "bigint" else _json_string(F.col(c).cast("string"))
              for c in EVIDENCE_COLUMNS]
    pairs = [F.concat(F.lit(f'"{c}": '), F.coalesce(v, F.lit("null"))) for c, v in zip(EVIDENCE_COLUMNS, values)]
    item = F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))
    items = F.array_sort(F.collect_list(F.struct("rank", item.alias("item"))))
    text = F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: x["item"]), ", "), F.lit("]"))
    return evidence.groupBy("day", "chain").agg(text.alias("snapshot")).withColumn(
        "snapshot", F.substring("snapshot", 1, SNAPSHOT_CHARS))


def snapshot_parity(archive: DataFrame, evidence: DataFrame, default_chain: str = DEFAULT_CHAIN) -> DataFrame:
    """Archived briefings with evidence: its snapshot as written today, and whether the
    archived one has the same digest."""
    snapshots = evidence_snapshots(evidence).withColumn("snapshot_hash", keccak256_hex(F.col("snapshot")))
    stored = archive.select("day", F.coalesce("chain", F.lit(default_chain)).alias("chain"), "created_at",
                            "source_rows_json").join(snapshots, ["day", "chain"])
    digest = keccak256_hex(F.col("source_rows_json"))
    hashed = stored.withColumn("archived_hash", F.when(F.col("source_rows_json").isNotNull(), digest))
    same = F.coalesce(F.col("snapshot_hash") == F.col("archived_hash"), F.lit(False))
    return hashed.select("day", "chain", "created_at", "snapshot", "snapshot_hash", "archived_hash", same.alias("same"))


def _conclusions(flows: DataFrame, suffix: str) -> DataFrame:
    """Per day and chain: the flagged bridges by name, and the net flow."""
    keys = ["day", "chain"]
    flagged = anomalies.anomalous_bridges(anomalies.anomaly_scores(flows), MAX_BRIDGES)
    names = flagged.groupBy(*keys).agg(F.array_sort(F.collect_list("bridge")).alias(f"bridges_{suffix}"))
    return flows.groupBy(*keys).agg(F.sum("net_amount_usd").cast(MONEY).alias(f"net_{suffix}")).join(names, keys, "left")


def conclusion_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each day and chain of the flows ``after``, what a briefing concludes from them
    and from the flows ``before``; ``reissue`` when the flagged bridges differ.

    A restated day also moves the scores of the 30 days after it, so days without new
    transfers can need another briefing.
    """
    both = _conclusions(after, "after").join(_conclusions(before, "before"), ["day", "chain"], "left")
    names = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("bridges_before", "bridges_after")]
    return both.select("day", "chain", *names, "net_before", "net_after").withColumn(
        "reissue", F.col("bridges_before") != F.col("bridges_after"))
