"""Log reports that SQL can state without parsing JSON, for DuckDB.

The cut-out message runs from the first marker through the line's last
``}``, counted in characters, and is empty when no brace follows the marker.
"""

SLICE_EMBEDDED_JSON = """
    WITH l AS (
        SELECT line_id, line,
               instr(line, '{"payload":') AS start,
               length(line) - length(regexp_replace(line, '^.*[}]', '')) AS last_brace
        FROM rpc_log_lines
        WHERE contains(line, '{"payload":'))
    SELECT line_id,
           CASE WHEN last_brace > start THEN substring(line, start, last_brace - start + 1)
                ELSE '' END AS message
    FROM l
"""
