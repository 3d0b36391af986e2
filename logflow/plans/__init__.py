"""End-to-end jobs composed from the operators, with command-line entry points."""
