"""Writers: JSON lines, key/value text, single ordered files and binary exports."""
