"""Fixed schemas of the input tables and of the stored and derived tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 18)
CENTS = T.DecimalType(23, 2)

TOKEN_TRANSFERS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("chain", T.StringType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOKEN_CATALOG = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("decimals", T.StringType()),
    T.StructField("total_supply", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

BRIDGE_ADDRESS_BOOK = T.StructType([
    T.StructField("chain", T.StringType()),
    T.StructField("bridge", T.StringType()),
    T.StructField("bridge_address", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

HOURLY_PRICES = T.StructType([
    T.StructField("chain", T.StringType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

BRIEFING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("day", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("source", T.StringType()),
])

MODEL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BRIEFING_ARCHIVE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("summary_text", T.StringType()),
    T.StructField("source_rows_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REGISTRY_LOGS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
])

INPUT_TABLES = {
    "token_transfers": TOKEN_TRANSFERS,
    "token_catalog": TOKEN_CATALOG,
    "bridge_address_book": BRIDGE_ADDRESS_BOOK,
    "hourly_prices": HOURLY_PRICES,
    "briefing_requests": BRIEFING_REQUESTS,
    "model_responses": MODEL_RESPONSES,
    "briefing_archive": BRIEFING_ARCHIVE,
    "registry_logs": REGISTRY_LOGS,
}

FLOW_KEYS = ["day", "chain", "bridge", "token_symbol"]
FLOW_MEASURES = ["in_amount_usd", "out_amount_usd", "net_amount_usd", "tx_count", "unique_wallets"]

FLOWS_DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("bridge", T.StringType()),
    T.StructField("token_symbol", T.StringType()),
    T.StructField("in_amount_usd", MONEY),
    T.StructField("out_amount_usd", MONEY),
    T.StructField("net_amount_usd", MONEY),
    T.StructField("tx_count", T.LongType()),
    T.StructField("unique_wallets", T.LongType()),
])

ADDRESS_BOOK_STORE = T.StructType([
    T.StructField("chain", T.StringType()),
    T.StructField("bridge", T.StringType()),
    T.StructField("bridge_address", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

BRIEFING_STORE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("summary_text", T.StringType()),
    T.StructField("source_rows_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fallback", T.BooleanType()),
])

PROOF = T.StructType([
    T.StructField("contract", T.StringType()),
    T.StructField("txHash", T.StringType()),
    T.StructField("blockNumber", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("summaryHash", T.StringType()),
    T.StructField("hasAnomaly", T.BooleanType()),
    T.StructField("evidenceRows", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("uri", T.StringType()),
])

CONTRAST_COLUMNS = [
    "level", "bridge", "token_symbol", "day", "chain",
    "in_usd_d", "out_usd_d", "net_usd_d", "txs_d", "uw_d",
    "in_usd_p1", "out_usd_p1", "net_usd_p1", "txs_p1", "uw_p1",
    "in_usd_7avg", "out_usd_7avg", "net_usd_7avg", "txs_7avg", "uw_7avg",
    "net_dod_pct", "net_vs7d_pct", "net_share_of_chain",
]

EVIDENCE_COLUMNS = [
    "chain", "day", "bridge", "token_symbol", "in_usd", "out_usd", "net_usd",
    "tx_count", "unique_wallets",
]

STORED_TRANSFERS = T.StructType(list(TOKEN_TRANSFERS.fields) + [T.StructField("day", T.DateType())])

QUARANTINE_KEY = ["day", "chain", "transaction_hash", "log_index", "reason"]

QUARANTINE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])

ALERTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("bridge", T.StringType()),
    T.StructField("zscore_30d", T.DoubleType()),
    T.StructField("net_usd", T.DoubleType()),
    T.StructField("sent_at", T.TimestampType()),
])

REGISTRY_STATE = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("summaryHash", T.StringType()),
    T.StructField("publications", T.LongType()),
    T.StructField("last_block", T.LongType()),
])

PUBLICATION = T.StructType(list(PROOF.fields) + [T.StructField("logIndex", T.LongType())])

DEPOSIT_SPANS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("address", T.StringType()),
    T.StructField("span", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("deposits", T.LongType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("bridges", T.ArrayType(T.StringType())),
])

BURST_ALERTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("deposits", T.LongType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("bridges", T.ArrayType(T.StringType())),
    T.StructField("sent_at", T.TimestampType()),
])

BRIDGE_SKETCHES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("chain", T.StringType()),
    T.StructField("bridge", T.StringType()),
    T.StructField("wallets", T.BinaryType()),
    T.StructField("amounts", T.BinaryType()),
])

CASE_KEY = ["day", "chain", "bridge"]

_CASE = [T.StructField("day", T.DateType()), T.StructField("chain", T.StringType()), T.StructField("bridge", T.StringType())]

ANOMALY_CASES = T.StructType([
    *_CASE,
    T.StructField("zscore_30d", T.DoubleType()),
    T.StructField("net_usd", T.DoubleType()),
    T.StructField("usual_net_usd", T.DoubleType()),
    T.StructField("main_driver", T.StringType()),
    T.StructField("uncovered_usd", MONEY),
    T.StructField("addresses_reached", T.LongType()),
    T.StructField("bridges_reached", T.ArrayType(T.StringType())),
])

CASE_DRIVERS = T.StructType([
    *_CASE,
    T.StructField("driver", T.StringType()),
    T.StructField("legs", T.LongType()),
    T.StructField("wallets", T.LongType()),
    T.StructField("net_usd", MONEY),
    T.StructField("usual_net_usd", T.DoubleType()),
])

CASE_TRAILS = T.StructType([
    *_CASE,
    T.StructField("address", T.StringType()),
    T.StructField("transfers", T.IntegerType()),
    T.StructField("reached_at", T.TimestampType()),
    T.StructField("is_bridge", T.BooleanType()),
])
