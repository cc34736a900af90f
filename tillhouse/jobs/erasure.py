"""Build a masked audit copy of the customer history with erasure requests applied.

To apply erasure to the loaded silver and gold tables as well, use ``Settings.erasure``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, max_by

from tillhouse.functions.dates import instant
from tillhouse.jobs.masking import columns_to_mask
from tillhouse.jobs.run import Run
from tillhouse.operators.masking import mask_columns
from tillhouse.operators.scd2 import CURRENT, END, START, VERSION
from tillhouse.plans.history import (
    PERSONAL_COLUMNS,
    customer_history,
    erase,
    erasure_requests,
)
from tillhouse.sources.tables import CUSTOMERS
from tillhouse.storage.lake import SILVER

MASKED_HISTORY = "masked_customer_history"


def erase_customers(run: Run, raw_customers: DataFrame) -> DataFrame:
    """Mask the history, expire deactivated customers, then write it atomically and return it.

    All SCD2 versions are retained. Previously erased customers keep their original erasure date.
    """
    history_df = customer_history(raw_customers).select(
        CUSTOMERS.key,
        VERSION,
        *PERSONAL_COLUMNS,
        "country",
        "loyalty_tier",
        START,
        END,
        CURRENT,
    )
    masked_df = mask_columns(history_df, {*PERSONAL_COLUMNS, *columns_to_mask(run)})
    requests_df = erasure_requests(raw_customers)
    erased_at = instant(run.at)
    target = run.lake.table(SILVER, MASKED_HISTORY)
    if target.exists():
        erased_by_customer = target.read().filter("is_erased").groupBy(CUSTOMERS.key)
        erasure_dates_df = erased_by_customer.agg(
            max_by(END, VERSION).alias("erased_at")
        )
        requests_df = requests_df.join(erasure_dates_df, CUSTOMERS.key, "left")
        erased_at = coalesce("erased_at", erased_at)
    requests_df = requests_df.withColumn("erased_at", erased_at)
    return run.publish(SILVER, MASKED_HISTORY, erase(masked_df, requests_df))
