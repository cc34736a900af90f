"""Status and severity constants used in the logs."""

# Job and stage statuses.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Check results. Only critical rules can fail; violations of other rules produce a warning.
PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

# Severity levels for rules, errors and alerts, in addition to WARNING.
INFO = "INFO"
ERROR = "ERROR"
CRITICAL = "CRITICAL"
