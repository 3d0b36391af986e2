"""Command-line entry points for the batch jobs.

    python -m logflow.plans.cli extract-messages INPUT OUTPUT [--overwrite]
    python -m logflow.plans.cli subscriber-report INPUT OUTPUT [--overwrite]
    python -m logflow.plans.cli log-analytics INPUT OUTPUT [--overwrite]
    python -m logflow.plans.cli export-images INPUT OUTPUT [--overwrite]
    python -m logflow.plans.cli max-temperature INPUT OUTPUT
    python -m logflow.plans.cli dedupe-messages | count-ids | count-numbers | message-images INPUT OUTPUT

(``python -m logflow ...`` runs the same jobs.)

The jobs of the last line read folders of exported messages, such as the output of
dedupe-messages. INPUT is a file or folder of text lines (gzip and other Hadoop codecs are
decompressed by extension; names starting with ``_`` or ``.`` are skipped).
Every job needs both locations and refuses to run without them. Outputs are
folders; an existing one is an error unless ``--overwrite`` is given, except
for the temperature report, which always replaces its output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logflow.operators import weather as W
from logflow.plans import log_jobs as J
from logflow.plans import message_jobs
from logflow.plans.log_analytics import run_log_analytics
from logflow.session import build_session
from logflow.plans.weather_jobs import export_yearly_maxima, yearly_maxima
from logflow.sinks.text import write_key_values, write_messages
from logflow.sources.text import read_lines
from logflow.sources.weather import read_weather_text
from logflow.tables import drop_staged


def extract_messages_job(spark: SparkSession, source: str, target: str,
                         overwrite: bool = False, strict: bool = False) -> int:
    """Log text to distinct messages, one JSON document per line; returns the count."""
    lines = read_lines(spark, source)
    messages = J.extract_messages(lines, on_error="fail" if strict else "drop")
    write_messages(messages, target, "overwrite" if overwrite else "errorifexists")
    return spark.read.text(target).count()


def subscriber_report_job(spark: SparkSession, source: str, target: str,
                          overwrite: bool = False) -> int:
    """Extraction, dedup and counting as one plan, written as ``msisdn<TAB>n`` lines."""
    report = J.subscriber_report(read_lines(spark, source))
    write_key_values(report, "msisdn", "n", target, "overwrite" if overwrite else "errorifexists")
    return spark.read.text(target).count()


def max_temperature_job(spark: SparkSession, source: str, target: str) -> dict:
    """Yearly maxima of valid readings as one ordered ``year<TAB>max`` file.

    The malformed-record count is gathered in the same pass with an observation.
    """
    readings = read_weather_text(spark, source)
    observed = Observation("weather")
    readings = readings.observe(observed, F.count(F.lit(1)).alias("records"),
                                F.count_if(~W.well_formed()).alias("malformed"))
    export_yearly_maxima(yearly_maxima(readings), target)
    return dict(observed.get)


def export_images_job(spark: SparkSession, source: str, target: str,
                      overwrite: bool = False) -> int:
    """One JPEG file per non-empty image of the deduplicated requests, under ``target/images``."""
    from logflow.plans.log_analytics import export_images
    from logflow.tables import stage

    deduped = stage(J.dedupe_messages(read_lines(spark, source)), "export-deduped")
    mode = "overwrite" if overwrite else "errorifexists"
    return export_images(deduped, target, mode=mode).count()


def log_analytics_job(spark: SparkSession, source: str, target: str,
                      overwrite: bool = False) -> DataFrame:
    return run_log_analytics(read_lines(spark, source), target, overwrite=overwrite)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["extract-messages", "subscriber-report",
                                        "log-analytics", "export-images", "max-temperature",
                                        *message_jobs.JOBS])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--work-dir", help="shared folder for intermediate tables, removed at the end "
                                           "(default: the session's spark.checkpoint.dir)")
    parser.add_argument("--strict", action="store_true",
                        help="stop at the first malformed embedded JSON (extract-messages)")
    args = parser.parse_args(argv)
    spark = build_session(f"logflow-{args.job}",
                          conf={"spark.checkpoint.dir": args.work_dir} if args.work_dir else None)
    try:
        if args.job == "extract-messages":
            print(f"messages\t{extract_messages_job(spark, args.input, args.output, args.overwrite, args.strict)}")
        elif args.job == "subscriber-report":
            print(f"subscribers\t{subscriber_report_job(spark, args.input, args.output, args.overwrite)}")
        elif args.job in message_jobs.JOBS:
            message_jobs.JOBS[args.job](spark, args.input, args.output, args.overwrite)
        elif args.job == "export-images":
            print(f"images\t{export_images_job(spark, args.input, args.output, args.overwrite)}")
        elif args.job == "log-analytics":
            for row in log_analytics_job(spark, args.input, args.output, args.overwrite).collect():
                print(f"{row.output}\t{row.rows}")
        else:
            for key, value in max_temperature_job(spark, args.input, args.output).items():
                print(f"{key}\t{value}")
    except Exception as err:
        print(f"logflow {args.job} failed: {err}", file=sys.stderr)
        return 1
    finally:
        drop_staged(spark)
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
