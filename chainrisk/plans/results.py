"""Score requests and the prediction log.

Users ask about an address; a request either has no usable address
(``rejected``), names a contract that was already scored, or is submitted for
enrichment and scoring.  The prediction log holds every scoring ever made;
lookups use each contract's newest record.  Addresses are matched by their
canonical (lower-case) form, so letter case never matters.

"Newest" orders records by wall-clock time (unparsable counts as oldest), then
smallest prediction (NULL last), larger transaction counts, smallest supply
and smallest joined ``TxList``, which makes the choice total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.addresses import canonical_address, is_blank
from chainrisk.functions.hexcode import code_length_bytes
from chainrisk.functions.maps import is_digit_text
from chainrisk.functions.times import parse_wall_clock, utc_date
from chainrisk.functions.verdicts import verdict, verdict_or_other
from chainrisk.operators.rows import ascending, descending, newest_first, pick_one_per_key, spread_nulls
from chainrisk.session import run_dir
from chainrisk.sinks.keyed_index import KeyedIndex
from chainrisk.sources.tables import read_table

WATCHLIST_SIZE = 20
PREDICTION_COLUMNS: tuple[str, ...] = (
    "supply", "TxList", "prediction", "num_transactions", "num_internal_transactions", "timestamp",
)
# Records before this wall-clock time form the index snapshot merged with newer records.
SNAPSHOT_CUTOFF = "2023-12-01 00:00:00.000000"


def newest_record_order() -> list[Column]:
    """Sort-key parts that put a contract's newest prediction record first, up to ``TxList``."""
    return [
        *newest_first(parse_wall_clock("timestamp")),
        *ascending(F.col("prediction")),
        *descending(F.col("num_transactions")),
        *descending(F.col("num_internal_transactions")),
        *ascending(F.col("supply")),
    ]


def canonical_predictions(predictions: DataFrame) -> DataFrame:
    """Prediction records with a canonical ``address``; others are left out."""
    return predictions.withColumn("address", canonical_address("address")).where(
        F.col("address").isNotNull()
    )


def newest_per_address(predictions: DataFrame) -> DataFrame:
    """Each canonical address's newest record (all prediction columns)."""
    order = [*newest_record_order(), *ascending(F.array_join("TxList", ","))]
    return pick_one_per_key(canonical_predictions(predictions), ["address"], order, PREDICTION_COLUMNS)


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Each canonical address's newest ``prediction`` alone, without the wide columns of its record."""
    order = [*newest_first(parse_wall_clock("timestamp")), *ascending(F.col("prediction"))]
    return pick_one_per_key(canonical_predictions(predictions), ["address"], order, ["prediction"])


def risky_addresses(predictions: DataFrame) -> DataFrame:
    """Lower-case addresses, well formed or not, whose newest prediction is '0'."""
    keyed = predictions.where(F.col("address").isNotNull()).withColumn("address", F.lower("address"))
    order = [*newest_first(parse_wall_clock("timestamp")), *ascending(F.col("prediction"))]
    return pick_one_per_key(keyed, ["address"], order, ["prediction"]).where("prediction = '0'").select("address")


def scored_addresses(predictions: DataFrame) -> DataFrame:
    """Distinct canonical addresses with any prediction record, NULL predictions included."""
    return canonical_predictions(predictions).select("address").distinct()


# -- requests ---------------------------------------------------------------------------------


def normalize_request_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's address as typed and its canonical form (NULL when not valid)."""
    requests = read_table(spark, tables, "api_requests")
    return requests.select("request_id", F.col("address").alias("raw"), canonical_address("address").alias("address"))


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Accept every request that carries an address; only NULL or empty text is rejected."""
    requests = read_table(spark, tables, "api_requests")
    return requests.select("request_id", "address", (~is_blank("address")).alias("valid"))


def run_validate_requests(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Write accepted and rejected requests to separate outputs."""
    checked = validate_requests(spark, tables)
    paths = {"accepted": f"{out}/accepted", "rejected": f"{out}/rejected"}
    checked.where("valid").drop("valid").write.parquet(paths["accepted"])
    checked.where(~F.col("valid")).drop("valid").write.parquet(paths["rejected"])
    return paths


def request_status(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with ``canonical`` address and ``status``: rejected, already_scored or submitted."""
    requests = read_table(spark, tables, "api_requests").withColumn(
        "canonical", canonical_address("address")
    )
    scored = scored_addresses(read_table(spark, tables, "prediction_log")).select(
        F.col("address").alias("key"), F.lit(True).alias("scored")
    )
    keyed = requests.withColumn("key", spread_nulls(F.col("canonical"), F.col("request_id")))
    joined = keyed.join(scored, "key", "left")
    status = (
        F.when(F.col("canonical").isNull(), F.lit("rejected"))
        .when(F.col("scored"), F.lit("already_scored"))
        .otherwise(F.lit("submitted"))
    )
    return joined.select("request_id", "address", "received_at", "canonical", status.alias("status"))


def unscored_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with a valid address that has no prediction yet."""
    statuses = request_status(spark, tables)
    return statuses.where(F.col("status") == "submitted").select(
        "request_id", F.col("canonical").alias("address")
    )


def request_daily_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of arrival: requests, rejected, already scored, submitted, distinct addresses."""
    statuses = request_status(spark, tables)
    status = F.col("status")
    return statuses.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status == "already_scored").alias("already_scored"),
        F.count_if(status == "submitted").alias("submitted"),
        F.countDistinct("canonical").alias("distinct_addresses"),
    )


def resolve_request_results(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's answer from its contract's newest record: Completed, Not Found or Error."""
    requests = read_table(spark, tables, "api_requests")
    return answers(requests.select("request_id", "address"), read_table(spark, tables, "prediction_log"))


def answers(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """``status`` and ``verdict`` for each ``request_id``, by the canonical form of its ``address``."""
    newest = newest_predictions(predictions).select(F.col("address").alias("key"), "prediction", F.lit(True).alias("found"))
    keyed = requests.withColumn("key", spread_nulls(canonical_address("address"), F.col("request_id")))
    label = verdict("prediction")
    status = (
        F.when(F.col("found").isNull(), F.lit("Not Found"))
        .when(label.isNotNull(), F.lit("Completed"))
        .otherwise(F.lit("Error"))
    )
    return keyed.join(newest, "key", "left").select(
        "request_id", status.alias("status"), F.when(F.col("found"), label).alias("verdict")
    )


def indexed_verdict(spark: SparkSession, index_root: str, address: str) -> DataFrame:
    """The verdict of one address as typed, from the one bucket of the keyed index that can hold it."""
    asked = spark.createDataFrame([(address, address)], "request_id string, address string")
    (canonical,) = asked.select(canonical_address("address")).first()
    return answers(asked, KeyedIndex(spark, index_root).read_key(canonical or "")).withColumnRenamed("request_id", "reference_id")


def contract_verdict_lookup(spark: SparkSession, tables: str, address: str | None = None) -> DataFrame:
    """The newest verdict of one address as typed; by default of the one scored most often. Always one row."""
    log = canonical_predictions(read_table(spark, tables, "prediction_log"))
    if address is None:
        most = log.groupBy("address").count().orderBy(F.desc("count"), "address").limit(1)
        asked = most.agg(F.first("address").alias("address"))
    else:
        asked = spark.createDataFrame([(address,)], "address string")
    asked = asked.select(F.col("address").alias("request_id"), "address")
    key = asked.select(canonical_address("address").alias("address"))
    mine = log.join(F.broadcast(key), "address", "left_semi")  # one row
    return answers(asked, mine).withColumnRenamed("request_id", "reference_id")


# -- prediction log ---------------------------------------------------------------------------


def prediction_counts_per_address(spark: SparkSession, tables: str) -> DataFrame:
    """Per canonical address: scorings, RISKY ones, SAFE ones and others (NULL included)."""
    predictions = canonical_predictions(read_table(spark, tables, "prediction_log"))
    p = F.col("prediction")
    return predictions.groupBy("address").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(p == "0").alias("risky"),
        F.count_if(p == "1").alias("safe"),
        F.count_if(p.isNull() | ~p.isin("0", "1")).alias("other"),
    )


def daily_prediction_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per scoring day and verdict: predictions and distinct contracts scored."""
    predictions = read_table(spark, tables, "prediction_log")
    ts = parse_wall_clock("timestamp")
    dated = predictions.where(ts.isNotNull())
    return dated.groupBy(utc_date(ts).alias("day"), verdict_or_other("prediction").alias("verdict")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.countDistinct(canonical_address("address")).alias("contracts"),
    )


def verdict_activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per verdict: predictions, mean activity, busiest contract, and records with a supply."""
    predictions = read_table(spark, tables, "prediction_log")
    supply = F.col("supply")
    has_supply = is_digit_text(supply) & ~supply.rlike(r"^0+\z")
    return predictions.groupBy(verdict_or_other("prediction").alias("verdict")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("num_transactions").alias("avg_transactions"),
        F.avg("num_internal_transactions").alias("avg_internal"),
        F.max("num_transactions").alias("max_transactions"),
        F.count_if(has_supply).alias("with_supply"),
    )


def latest_prediction_per_address(spark: SparkSession, tables: str) -> DataFrame:
    """Per contract: its newest verdict and how often it has been scored."""
    newest = pick_one_per_key(
        canonical_predictions(read_table(spark, tables, "prediction_log")),
        ["address"],
        [*newest_first(parse_wall_clock("timestamp")), *ascending(F.col("prediction"))],
        ["timestamp", "prediction"],
        [F.count(F.lit(1)).alias("scored")],
    )
    return newest.select("address", "scored", "timestamp", "prediction", verdict("prediction").alias("verdict"))


def verdict_flips(spark: SparkSession, tables: str) -> DataFrame:
    """Contracts whose verdict changed between consecutive scorings.

    Records with a prediction other than '0' or '1' are set aside before
    pairing; the count of all scorings still includes them. Flips are counted
    within each address and day, so a contract scored very often spans several
    tasks, and the flips between days are added from one row a day.
    """
    predictions = canonical_predictions(read_table(spark, tables, "prediction_log"))
    totals = predictions.groupBy("address").agg(F.count(F.lit(1)).alias("scorings"))
    labelled = predictions.where(F.col("prediction").isin("0", "1")).select(
        "address", "prediction", F.unix_micros(parse_wall_clock("timestamp")).alias("at")
    )
    day = F.floor(F.col("at") / 86_400_000_000).alias("day")
    # Records equal in time and prediction give the same flips in any order.
    in_day = Window.partitionBy("address", "day").orderBy(F.col("at").asc_nulls_first(), F.col("prediction"))
    paired = labelled.select("*", day).select(
        "address", "day", "prediction",
        F.lag("prediction").over(in_day).alias("before"),
        F.lead("prediction").over(in_day).alias("after"),
    )
    days = paired.groupBy("address", "day").agg(
        F.count(F.when(F.col("before") != F.col("prediction"), 1)).alias("flips"),
        F.max(F.when(F.col("before").isNull(), F.col("prediction"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("prediction"))).alias("last"),
    )
    by_day = Window.partitionBy("address").orderBy(F.col("day").asc_nulls_first())
    joined = days.select(
        "address", "flips", "last",
        F.coalesce(F.lag("last").over(by_day) != F.col("first"), F.lit(False)).cast("long").alias("edge"),
        F.lead("last").over(by_day).isNull().alias("newest"),
    )
    per_address = joined.groupBy("address").agg(
        F.sum(F.col("flips") + F.col("edge")).alias("flips"),
        F.max(F.when(F.col("newest"), F.col("last"))).alias("last_prediction"),
    )
    return (
        per_address.where(F.col("flips") > 0)
        .join(totals, "address")
        .select("address", "scorings", F.col("flips").cast("long"), "last_prediction")
    )


def risky_contract_watchlist(spark: SparkSession, tables: str, k: int = WATCHLIST_SIZE) -> DataFrame:
    """The ``k`` most active contracts whose newest verdict is RISKY, with supply and code size."""
    newest = pick_one_per_key(
        canonical_predictions(read_table(spark, tables, "prediction_log")),
        ["address"],
        newest_record_order(),
        ["prediction", "num_transactions", "num_internal_transactions", "supply"],
    )
    risky = newest.where(F.col("prediction") == "0").select(
        "address",
        (F.col("num_transactions") + F.col("num_internal_transactions")).cast("long").alias("activity"),
        "supply",
    )
    top = risky.orderBy(F.desc("activity"), F.asc("address")).limit(k)
    lookups = read_table(spark, tables, "contract_lookups").withColumn("address", F.lower("address"))
    wanted = lookups.join(F.broadcast(top.select("address")), "address", "left_semi")  # k addresses
    code = pick_one_per_key(
        wanted.withColumn("code_bytes", code_length_bytes("bytecode")),
        ["address"],
        descending(F.unix_micros("fetched_at")),
        ["code_bytes"],
    )
    w = Window.orderBy(F.desc("activity"), F.asc("address"))
    return top.join(code, "address", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "address", "activity", "supply", "code_bytes"
    )


def _index_parts(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    predictions = read_table(spark, tables, "prediction_log").select("address", *PREDICTION_COLUMNS)
    before = parse_wall_clock("timestamp") < parse_wall_clock(F.lit(SNAPSHOT_CUTOFF))
    older = F.coalesce(before, F.lit(False))
    return predictions.where(older), predictions.where(~older)


def update_prediction_index(spark: SparkSession, index_root: str, batch: DataFrame) -> int:
    """Merge ``batch`` into the keyed index under ``index_root``; returns the new version's number.

    Each canonical address keeps its newest record. Only the buckets that the batch
    falls in are written anew, and merging the same batch again changes no row, so
    it may be retried, and batch jobs and streams may write to one index in turn.
    """
    records = canonical_predictions(batch).select("address", *PREDICTION_COLUMNS)
    newest = lambda rows: newest_per_address(rows).select("address", *PREDICTION_COLUMNS)
    return KeyedIndex(spark, index_root).merge(records, newest)


def upsert_prediction_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write an index of the older records, merge the newer ones into it, and return the version this gives."""
    snapshot, batch = _index_parts(spark, tables)
    root = run_dir(spark, "upsert_prediction_index")
    for records in (snapshot, batch):
        update_prediction_index(spark, root, records)
    return KeyedIndex(spark, root).read()


# -- DuckDB statements stating the exact results above (used by the tests) ------------------

_CANON = "CASE WHEN regexp_full_match({c}, '0[xX][0-9a-fA-F]{{40}}') THEN lower({c}) END"
_TS = "try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])"
_NEWEST_ORDER_SQL = f"""{_TS} DESC NULLS LAST, prediction ASC NULLS LAST, num_transactions DESC NULLS LAST,
  num_internal_transactions DESC NULLS LAST, supply ASC NULLS LAST,
  array_to_string(TxList, ',') ASC NULLS LAST"""
_RANKED_PREDICTIONS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY {_NEWEST_ORDER_SQL}) AS pick,
         count(*) OVER (PARTITION BY address) AS scored
  FROM (SELECT * REPLACE ({_CANON.format(c='address')} AS address) FROM prediction_log)
  WHERE address IS NOT NULL)
"""
_STATUS_SQL = f"""
WITH p AS (SELECT DISTINCT {_CANON.format(c='address')} AS a FROM prediction_log),
r AS (SELECT *, {_CANON.format(c='address')} AS a FROM api_requests)
SELECT r.*, CASE WHEN r.a IS NULL THEN 'rejected'
                 WHEN r.a IN (SELECT a FROM p WHERE a IS NOT NULL) THEN 'already_scored'
                 ELSE 'submitted' END AS status
FROM r
"""

NORMALIZE_REQUEST_ADDRESSES_SQL = f"""
SELECT request_id, address AS raw, {_CANON.format(c='address')} AS address FROM api_requests
"""

VALIDATE_REQUESTS_SQL = "SELECT request_id, address, coalesce(address, '') <> '' AS valid FROM api_requests"

UNSCORED_REQUESTS_SQL = f"SELECT request_id, a AS address FROM ({_STATUS_SQL}) WHERE status = 'submitted'"

SUBMIT_SCORE_REQUESTS_SQL = f"SELECT request_id, address, status FROM ({_STATUS_SQL})"

REQUEST_DAILY_FUNNEL_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'already_scored') AS already_scored,
       count(*) FILTER (WHERE status = 'submitted') AS submitted,
       count(DISTINCT a) AS distinct_addresses
FROM ({_STATUS_SQL}) GROUP BY 1
"""

RESOLVE_REQUEST_RESULTS_SQL = f"""
WITH n AS (SELECT address, prediction FROM ({_RANKED_PREDICTIONS_SQL}) WHERE pick = 1)
SELECT request_id,
       CASE WHEN n.address IS NULL THEN 'Not Found' WHEN n.prediction IN ('0', '1') THEN 'Completed'
            ELSE 'Error' END AS status,
       CASE n.prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' END AS verdict
FROM api_requests r LEFT JOIN n ON n.address = {_CANON.format(c='r.address')}
"""

CONTRACT_VERDICT_LOOKUP_SQL = f"""
SELECT address AS reference_id, CASE WHEN prediction IN ('0', '1') THEN 'Completed' ELSE 'Error' END AS status,
       CASE prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' END AS verdict
FROM ({_RANKED_PREDICTIONS_SQL}) WHERE pick = 1 ORDER BY scored DESC, address LIMIT 1
"""

PREDICTION_COUNTS_PER_ADDRESS_SQL = f"""
SELECT a AS address, count(*) AS predictions, count(*) FILTER (WHERE prediction = '0') AS risky,
       count(*) FILTER (WHERE prediction = '1') AS safe,
       count(*) FILTER (WHERE prediction IS NULL OR prediction NOT IN ('0', '1')) AS other
FROM (SELECT *, {_CANON.format(c='address')} AS a FROM prediction_log) WHERE a IS NOT NULL GROUP BY 1
"""

DAILY_PREDICTION_SUMMARY_SQL = f"""
SELECT CAST({_TS} AS DATE) AS day,
       CASE prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' ELSE 'OTHER' END AS verdict,
       count(*) AS predictions, count(DISTINCT {_CANON.format(c='address')}) AS contracts
FROM prediction_log WHERE {_TS} IS NOT NULL GROUP BY 1, 2
"""

VERDICT_ACTIVITY_PROFILE_SQL = """
SELECT CASE prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' ELSE 'OTHER' END AS verdict,
       count(*) AS predictions, avg(num_transactions) AS avg_transactions,
       avg(num_internal_transactions) AS avg_internal, max(num_transactions) AS max_transactions,
       count(*) FILTER (WHERE regexp_full_match(supply, '[0-9]+') AND NOT regexp_full_match(supply, '0+'))
         AS with_supply
FROM prediction_log GROUP BY 1
"""

LATEST_PREDICTION_PER_ADDRESS_SQL = f"""
SELECT address, scored, timestamp, prediction,
       CASE prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' END AS verdict
FROM ({_RANKED_PREDICTIONS_SQL}) WHERE pick = 1
"""

VERDICT_FLIPS_SQL = f"""
WITH c AS (SELECT * REPLACE ({_CANON.format(c='address')} AS address) FROM prediction_log),
k AS (SELECT * FROM c WHERE address IS NOT NULL),
l AS (SELECT address, prediction,
             lag(prediction) OVER w AS previous, row_number() OVER w AS n
      FROM k WHERE prediction IN ('0', '1')
      WINDOW w AS (PARTITION BY address ORDER BY {_TS} ASC NULLS FIRST, prediction ASC NULLS LAST,
                   num_transactions DESC NULLS LAST, num_internal_transactions DESC NULLS LAST,
                   supply ASC NULLS LAST, array_to_string(TxList, ',') ASC NULLS LAST)),
f AS (SELECT address, count(*) FILTER (WHERE previous IS NOT NULL AND previous <> prediction) AS flips,
             arg_max(prediction, n) AS last_prediction FROM l GROUP BY 1),
t AS (SELECT address, count(*) AS scorings FROM k GROUP BY 1)
SELECT f.address, scorings, flips, last_prediction FROM f JOIN t USING (address) WHERE flips > 0
"""

RISKY_CONTRACT_WATCHLIST_SQL = f"""
WITH n AS (SELECT address, CAST(num_transactions + num_internal_transactions AS BIGINT) AS activity, supply
           FROM ({_RANKED_PREDICTIONS_SQL}) WHERE pick = 1 AND prediction = '0'),
top AS (SELECT * FROM n ORDER BY activity DESC, address LIMIT 20),
code AS (SELECT lower(address) AS address,
                CAST(ceil(length(CASE WHEN starts_with(bytecode, '0x') THEN substr(bytecode, 3)
                                      ELSE bytecode END) / 2.0) AS BIGINT) AS code_bytes
         FROM contract_lookups)
SELECT CAST(row_number() OVER (ORDER BY activity DESC, top.address) AS INTEGER) AS rank, top.address,
       activity, supply, code_bytes
FROM top LEFT JOIN code USING (address)
"""

UPSERT_PREDICTION_INDEX_SQL = f"""
SELECT address, supply, TxList, prediction, num_transactions, num_internal_transactions, timestamp
FROM ({_RANKED_PREDICTIONS_SQL}) WHERE pick = 1
"""
