"""The whole log analysis in one run: five outputs from one read of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logflow.operators import images as I
from logflow.operators import messages as M
from logflow.plans import log_jobs as J
from logflow.sinks.binary import read_binary_files, write_binary_files
from logflow.sinks.text import write_key_values, write_messages
from logflow.tables import drop_folder, stage

OUTPUTS = ("json", "json-cnt", "json-excluded", "json-excluded-cnt", "json-decoded")


def image_files(deduped: DataFrame) -> DataFrame:
    """``message_id, name, content`` for every non-empty image of the deduplicated messages.

    The name comes from the SHA-256 of the message text, which is unique among
    deduplicated messages, so reruns write the same names.
    """
    images = I.drop_empty_images(I.decode_images(deduped))
    name = F.concat(F.lit("image-"), F.sha2(F.col(M.MESSAGE), 256), F.lit(".jpg"))
    return images.select(M.MESSAGE_ID, name.alias("name"), I.CONTENT)


def export_images(deduped: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write one JPEG file per image under ``path/images``; return what was written.

    ``deduped`` should be a stored table, since it is read twice: once to write
    the files and once for the name-to-id mapping. Returns ``message_id, name,
    n_bytes, sha256``, the digests taken from the files as read back.
    """
    spark = deduped.sparkSession
    files = image_files(deduped)
    write_binary_files(files, path, subdir="images", mode=mode)
    written = I.with_digest(read_binary_files(spark, f"{path}/images"))
    names = deduped.select(M.MESSAGE_ID, F.concat(F.lit("image-"), F.sha2(F.col(M.MESSAGE), 256),
                                                  F.lit(".jpg")).alias("name"))
    return written.join(names, "name").select(M.MESSAGE_ID, "name", "n_bytes", "sha256")


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count gathered while it is written, sparing a separate count job."""
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def run_log_analytics(lines: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Write the five outputs under ``out_dir`` and return ``output, rows`` per output.

    The log is read and parsed once: the distinct messages with their fields
    are stored as a table in the shared work folder, the deduplicated messages
    as a second one, and every output is derived from those. ``overwrite``
    replaces earlier text outputs; image files of the same names are replaced.
    """
    spark = lines.sparkSession
    mode = "overwrite" if overwrite else "errorifexists"
    fields = M.message_fields(lines).select(M.MESSAGE, M.MESSAGE_ID, M.DIRECTION)
    extracted = stage(fields.distinct(), "log-run-messages")
    deduped = stage(M.dedupe_messages(extracted), "log-run-deduped")
    observed = {}
    frame, observed["json"] = _counted(extracted)
    write_messages(frame, f"{out_dir}/json", mode)
    frame, observed["json-cnt"] = _counted(M.count_message_ids(extracted))
    write_key_values(frame, M.MESSAGE_ID, "n", f"{out_dir}/json-cnt", mode)
    frame, observed["json-excluded"] = _counted(deduped)
    write_messages(frame, f"{out_dir}/json-excluded", mode)
    frame, observed["json-excluded-cnt"] = _counted(M.count_message_ids(deduped))
    write_key_values(frame, M.MESSAGE_ID, "n", f"{out_dir}/json-excluded-cnt", mode)
    counts = {name: observation.get["rows"] for name, observation in observed.items()}
    images = export_images(deduped, f"{out_dir}/json-decoded",
                           mode="overwrite" if overwrite else "errorifexists")
    counts["json-decoded"] = images.count()
    return spark.createDataFrame([(name, counts[name]) for name in OUTPUTS],
                                 "output string, rows bigint")


def extract_strictly(lines: DataFrame, path: str) -> int | None:
    """Write the extracted messages to the new folder ``path`` and return how many there are.

    The first malformed message stops the job. Then there is no output, and the result is None.
    """
    messages, observation = _counted(J.extract_messages(lines, on_error="fail"))
    try:
        write_messages(messages, path)
    except Exception as error:
        if M.MALFORMED not in str(error):
            raise
        drop_folder(lines.sparkSession, path)  # left empty by the stopped job
        return None
    return observation.get["rows"]
