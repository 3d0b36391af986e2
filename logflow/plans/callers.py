"""How callers use the gateway: their sessions, whether they come back, and in which order they call methods."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.times import milliseconds_between
from logflow.operators import messages as M
from logflow.plans.calls import logged_at
from logflow.tables import stage

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_GAP_MS = 30 * 60_000
SKETCH_SIZE = 14  # 2 ** 14 hashes for each day keep estimates within about 1 %


def timed_requests(lines: DataFrame) -> DataFrame:
    """``line_id, at, msisdn, message_id, method`` of requests with a phone number and a log time."""
    fields = M.message_fields(lines.withColumn("at", logged_at(F.col("line"))), keep=("line_id", "at"))
    return fields.where((F.col(M.DIRECTION) == "IN") & F.col(M.MSISDN).isNotNull() & F.col("at").isNotNull()) \
        .select("line_id", "at", M.MSISDN, M.MESSAGE_ID, M.METHOD)


def caller_sessions(requests: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``msisdn, started_at, ended_at, calls``: a number's requests with less than ``gap_ms`` between neighbours.

    Requests in one stretch of ``gap_ms`` on the clock always share a session. So each number is first
    reduced to its stretches, of which it has as many as the log is long, and only these are put in order.
    ``calls`` counts distinct ids, NULL as one.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    stretch = F.floor(milliseconds_between(epoch, F.col("at")) / gap_ms).alias("stretch")
    calls = stage(requests.groupBy(M.MSISDN, stretch, M.MESSAGE_ID)
                  .agg(F.min("at").alias("first"), F.max("at").alias("last")), "calls-by-stretch")
    stretches = calls.groupBy(M.MSISDN, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(M.MSISDN).orderBy("stretch")
    waited = milliseconds_between(F.lag("last").over(in_order), F.col("first"))
    begins = F.when(F.coalesce(waited >= gap_ms, F.lit(True)), F.col("first"))
    sessions = stretches.withColumn("begins", begins) \
        .withColumn("started_at", F.last("begins", ignorenulls=True).over(in_order)) \
        .select(M.MSISDN, "stretch", "started_at")
    return calls.join(sessions, [M.MSISDN, "stretch"]).groupBy(M.MSISDN, "started_at").agg(
        F.max("last").alias("ended_at"), F.count_distinct(F.struct(M.MESSAGE_ID)).alias("calls"))


def store_daily_callers(requests: DataFrame, path: str) -> None:
    """Add a summary of each log day's phone numbers, a theta sketch, to the table at ``path``."""
    requests.groupBy(F.to_date("at").alias("day")).agg(F.theta_sketch_agg(M.MSISDN, SKETCH_SIZE).alias("callers")) \
        .write.mode("append").parquet(path)


def callers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row: ``callers``, the united summary of the days from ``first`` to ``last``."""
    return summaries.where(F.col("day").between(first, last)).agg(F.theta_union_agg("callers", SKETCH_SIZE).alias("callers"))


def common_callers(spark: SparkSession, path: str, one: tuple[date, date], other: tuple[date, date]) -> float:
    """About how many numbers called in both of two ranges of days, told from the stored summaries alone."""
    summaries = spark.read.parquet(path)
    both = callers_between(summaries, *one).join(callers_between(summaries, *other).withColumnRenamed("callers", "others"))
    return float(both.select(F.theta_sketch_estimate(F.theta_intersection("callers", "others"))).first()[0] or 0)


def returning_callers(summaries: DataFrame) -> DataFrame:
    """``from_week, to_week, callers``: about how many numbers called in both weeks, for each pair of weeks."""
    weeks = summaries.groupBy(F.to_date(F.date_trunc("week", "day")).alias("week")) \
        .agg(F.theta_union_agg("callers", SKETCH_SIZE).alias("callers"))
    later = weeks.select(F.col("week").alias("to_week"), F.col("callers").alias("others"))
    return weeks.withColumnRenamed("week", "from_week").join(later, F.col("from_week") <= F.col("to_week")) \
        .select("from_week", "to_week",
                F.theta_sketch_estimate(F.theta_intersection("callers", "others")).cast("double").alias("callers"))


def shortened(sequence: list[str], longest: int) -> list[str]:
    """A shorter sequence that holds the same patterns of up to ``longest`` items, gaps allowed.

    An item can go if no such pattern needs it: if the shortest pattern whose first match ends there and
    the shortest whose last match begins there have more than ``longest + 1`` items together.
    """
    def depths(items: Iterable[str], keep: Callable[[int, int], bool]) -> Iterator[int]:
        nearest: dict[str, int] = {}  # for each item: the least depth since it last stood
        for i, item in enumerate(items):
            depth = nearest.get(item, 0) + 1
            if keep(i, depth):
                for other in nearest:
                    nearest[other] = min(nearest[other], depth)
                nearest[item] = depth
                yield depth
            else:
                yield 0

    ahead = list(depths(sequence, lambda i, depth: True))
    last = len(sequence) - 1
    behind = list(depths(reversed(sequence), lambda i, depth: ahead[last - i] + depth <= longest + 1))
    return [item for item, depth in zip(sequence, reversed(behind)) if depth]


def method_sequences(requests: DataFrame, share: int = 5) -> DataFrame:
    """``pattern, callers``: orders of two or more methods that one in ``share`` numbers goes through.

    A number's sequence is the method of each of its calls, retries left out. It supports a pattern if it
    holds the methods in that order, with or without others in between. Counts are exact.

    No pattern can be longer than the sequences of one in ``share`` numbers. Sequences are cut down to
    what patterns of that length can tell apart, range by range, so that a number with very many calls
    never stands in one row whole.
    """
    named = requests.where(F.col(M.METHOD).isNotNull())
    calls = stage(named.groupBy(M.MSISDN, M.MESSAGE_ID).agg(F.min(F.struct("at", "line_id", M.METHOD)).alias("call"))
                  .select(M.MSISDN, "call.*"), "calls-in-order")
    lengths = calls.groupBy(M.MSISDN).agg(F.count("*").alias("length"))
    numbers = lengths.count()
    needed = -(-numbers // share)
    at_least = F.sum("n").over(Window.orderBy(F.desc("length")))
    longest = lengths.groupBy("length").agg(F.count("*").alias("n")).withColumn("at_least", at_least) \
        .where(F.col("at_least") >= needed).agg(F.max("length")).first()[0] if numbers else 0
    empty = requests.sparkSession.createDataFrame([], "pattern array<string>, callers bigint")
    if longest < 2:
        return empty
    frequent = calls.groupBy(M.METHOD).agg(F.count_distinct(M.MSISDN).alias("n")).where(F.col("n") >= needed)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(number: str, start: tuple, methods: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"msisdn": [number], "at": [start[0]], "line_id": [start[1]], "methods": [methods]},
                                              pa.schema([("msisdn", pa.string()), ("at", pa.timestamp("us")),
                                                         ("line_id", pa.int64()), ("methods", pa.list_(pa.string()))]))

        number, start, methods = None, (), []
        for batch in batches:
            for own, at, line_id, method in zip(*(column.to_pylist() for column in batch.columns)):
                if own != number:
                    if methods:
                        yield piece(number, start, shortened(methods, longest))
                    number, start, methods = own, (at, line_id), []
                methods.append(method)
            methods = shortened(methods, longest)
        if methods:
            yield piece(number, start, methods)

    order = [M.MSISDN, "at", "line_id"]
    pieces = calls.join(frequent, M.METHOD, "left_semi").select(*order, M.METHOD) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(cut, "msisdn string, at timestamp_ntz, line_id bigint, methods array<string>")
    whole = F.pandas_udf(lambda rows: rows.map(lambda methods: shortened(list(methods), longest)), "array<string>")
    sequences = pieces.groupBy(M.MSISDN).agg(F.array_sort(F.collect_list(F.struct("at", "line_id", "methods"))).alias("pieces")) \
        .select(whole(F.flatten("pieces.methods")).alias("methods")) \
        .select(F.transform("methods", lambda method: F.array(method)).alias("sequence"))
    sequences = stage(sequences, "method-sequences")
    supported = PrefixSpan(minSupport=(needed - 0.5) / max(needed, sequences.count()), maxPatternLength=int(longest)) \
        .findFrequentSequentialPatterns(sequences)
    return supported.where((F.size("sequence") >= 2) & (F.col("freq") >= needed)) \
        .select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("callers"))
