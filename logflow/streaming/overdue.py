"""Calls without an answer in time, reported while the gateway log streams in.

Two queries work together. The first reads the log, notes requests and answers, and stamps each with the log
time at which it was read: the latest timestamp of any line so far. The second keeps the first request and the
first answer of every id in its state, and a table of the calls still waiting. Since each row
carries its own log time, results do not depend on how the log is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.times import milliseconds_between
from logflow.operators import messages as M
from logflow.operators.carry import with_running_max
from logflow.plans.calls import logged_at, requests_and_answers
from logflow.tables import LOG_LINES_SCHEMA, dropping_staged, has_data, move_folder, read_parquet_or_empty, stage

WAIT_MS = 5 * 60_000
EPOCH = "1970-01-01"
CALLS = "message_id string, line_id bigint, answers boolean, method string, at_ms bigint, clock timestamp"
REPORTED = "message_id string, line_id bigint, at_ms bigint, method string"


def _ms(timestamp) -> F.Column:
    return milliseconds_between(F.lit(EPOCH).cast("timestamp_ntz"), timestamp)


def _note_calls(state_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch's requests and answers to ``<state_dir>/calls``.

    The folder of a batch appears there at once and complete; a batch that comes again is left as it is.
    A last row without an id holds the log time reached.
    """
    def folder(batch_id: int) -> str:
        return f"{state_dir}/calls/{batch_id:012d}"

    def write(batch: DataFrame, batch_id: int) -> None:
        if has_data(folder(batch_id)):
            return
        spark = batch.sparkSession
        reached = None
        if has_data(folder(batch_id - 1)):
            reached = spark.read.parquet(folder(batch_id - 1)).agg(F.max(F.unix_millis("clock"))).first()[0]
        with dropping_staged(spark):
            lines = stage(batch.select("line_id", "line"), "streamed-lines")
            times = lines.groupBy("line_id").agg(F.max(_ms(logged_at(F.col("line")))).alias("logged"))
            clocks = stage(with_running_max(times, ["line_id"], F.greatest("logged", F.lit(reached).cast("bigint")), "ms")
                           .select("line_id", F.timestamp_millis("ms").alias("clock")), "log-times")
            calls = requests_and_answers(lines).join(clocks, "line_id") \
                .select(M.MESSAGE_ID, "line_id", "answers", M.METHOD, _ms(F.col("at")).alias("at_ms"), "clock")
            tick = clocks.agg(F.max("clock").alias("clock"))
            new = f"{state_dir}/unfinished-{batch_id}"
            calls.unionByName(tick, allowMissingColumns=True).write.mode("overwrite").parquet(new)
        move_folder(spark, new, folder(batch_id))

    return write


def _report_overdue(state_dir: str, wait_ms: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the calls that became overdue to ``<state_dir>/overdue``.

    A batch holds the first request and answer of each id that it touched. Calls without an answer wait in
    ``<state_dir>/waiting``, where the next batch finds them, so ids that are settled are not looked at again.
    """
    overdue, waiting = f"{state_dir}/overdue", f"{state_dir}/waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with dropping_staged(spark):
            touched = stage(batch, "touched-calls")
            reached = touched.agg(F.max("clock_ms")).first()[0]
            before = read_parquet_or_empty(spark, f"{waiting}/batch_id={batch_id - 1}", REPORTED)
            calls = touched.where(F.col("call").isNotNull()).select(M.MESSAGE_ID, "call.*", "answer") \
                .unionByName(before.join(touched, M.MESSAGE_ID, "left_anti"), allowMissingColumns=True)
            limit, answered = F.col("at_ms") + wait_ms, F.col("answer").isNotNull()
            late = F.when(answered, (F.col("line_id") < F.col("answer.line_id")) & (F.col("answer.clock_ms") > limit)) \
                .otherwise(F.lit(reached) > limit)
            judged = stage(calls.select(M.MESSAGE_ID, "line_id", "at_ms", M.METHOD, late.alias("late"), answered.alias("answered"))
                           .where(F.col("late") | ~F.col("answered")), "judged-calls")
            judged.where(~F.col("late")).drop("late", "answered").write.mode("overwrite").parquet(f"{waiting}/batch_id={batch_id}")
            known = read_parquet_or_empty(spark, overdue, "message_id string, batch_id bigint").where(F.col("batch_id") < batch_id)
            judged.where("late").drop("late", "answered").join(known, M.MESSAGE_ID, "left_anti") \
                .write.mode("overwrite").parquet(f"{overdue}/batch_id={batch_id}")

    return write


def start_noting_calls(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int = 1,
                       available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Read log files in the order of their arrival and note their requests and answers."""
    lines = spark.readStream.schema(LOG_LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = lines.writeStream.option("checkpointLocation", f"{state_dir}/calls-checkpoint").foreachBatch(_note_calls(state_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_watching_calls(spark: SparkSession, state_dir: str, wait_ms: int = WAIT_MS,
                         available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append each overdue call to ``<state_dir>/overdue`` once log time has passed its limit."""
    calls = spark.readStream.schema(CALLS).option("recursiveFileLookup", True).parquet(f"{state_dir}/calls") \
        .withColumn("clock_ms", F.unix_millis("clock"))
    answers = F.col("answers")
    first = calls.groupBy(M.MESSAGE_ID).agg(
        F.min(F.when(~answers, F.struct("line_id", "at_ms", M.METHOD))).alias("call"),
        F.min(F.when(answers, F.struct("line_id", "clock_ms"))).alias("answer"), F.max("clock_ms").alias("clock_ms"))
    writer = first.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/overdue-checkpoint") \
        .foreachBatch(_report_overdue(state_dir, wait_ms))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def overdue_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """``message_id, line_id, requested_at, method`` of the calls reported so far."""
    requested = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("at_ms") / F.lit(1000).cast("decimal(4,0)"))
    return spark.read.schema(REPORTED).parquet(f"{state_dir}/overdue") \
        .select(M.MESSAGE_ID, "line_id", requested.alias("requested_at"), M.METHOD)


def run_overdue_calls(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int = 1,
                      wait_ms: int = WAIT_MS) -> DataFrame:
    """Work through the files at hand, then return all calls reported so far."""
    for query in (lambda: start_noting_calls(spark, source_dir, state_dir, max_files_per_trigger),
                  lambda: start_watching_calls(spark, state_dir, wait_ms)):
        query().awaitTermination()
    return overdue_calls(spark, state_dir)
