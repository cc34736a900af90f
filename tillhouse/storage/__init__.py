"""Storage layout and atomic writes for the lake's tables and logs."""
