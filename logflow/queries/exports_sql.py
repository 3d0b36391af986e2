"""The binary export reports stated as SQL over ``binary_blobs``, for DuckDB.

Each file's size and digest equal those of one non-empty content, and the
per-task part files together hold every non-null content.
"""

WRITE_BINARY_FILES = """
    SELECT CAST(octet_length(content) AS BIGINT) AS n_bytes, sha256(content) AS sha256
    FROM binary_blobs WHERE content IS NOT NULL AND octet_length(content) > 0
"""

WRITE_BINARY_COMPRESSED = WRITE_BINARY_FILES

WRITE_BINARY_PARTS = """
    SELECT CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS bytes
    FROM binary_blobs WHERE content IS NOT NULL
"""
