"""Physical plans: one parse per line, one Python node, partial aggregation, broadcasts."""

from logflow.functions.base64_bytes import decode_lenient_base64
from logflow.operators import messages as M
from logflow.queries import logs, weather


def _plan(df) -> str:
    """The executed plan, in its final adaptive form when adaptive execution ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return plan.toString()


def test_message_fields_parse_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/rpc_log_lines.parquet")
    plan = _plan(M.message_fields(lines))
    assert plan.count("parseJson(") == 1
    assert plan.count("ArrowEvalPython") == 1


def test_subscriber_report_combines_before_shuffles(spark, data_dir):
    plan = _plan(logs.subscriber_report(spark, f"{data_dir}/sf0.01"))
    assert "partial_min(" in plan and "partial_count(" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "StringContains(line," in plan


def test_country_report_broadcasts_station_list(spark, data_dir):
    plan = _plan(weather.max_temperature_by_country(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    assert "partial_max(" in plan


def test_counts_shuffle_digests_not_texts(spark, data_dir):
    for report in (logs.count_message_ids, logs.count_msisdn_requests, logs.retried_requests):
        plan = _plan(report(spark, f"{data_dir}/sf0.01"))
        shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffled and not any("hashpartitioning(message#" in line or ", message#" in line for line in shuffled)


def test_base64_text_is_cleaned_once(spark):
    texts = spark.createDataFrame([("_9j-QQ==",), ("/9j\n+QQ",), ("aGkx",), ("aGkxb",), ("",), (None,)], "text string")
    decoded = texts.select(decode_lenient_base64(texts.text).alias("content"))
    assert _plan(decoded).count("regexp_replace(") == 1
    assert [r.content for r in decoded.collect()] == [b"\xff\xd8\xfeA", b"\xff\xd8\xfeA", b"hi1", b"hi1", b"", None]
