"""Batch ids and time stamps in output names."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time stamp layout of batch ids and output names: 20250131_142501.
STAMP = "yyyyMMdd_HHmmss"


def batch_stamp(kind: str, when: Column) -> Column:
    """``{kind}_{yyyyMMdd_HHmmss}`` for each row's time stamp."""
    return F.concat(F.lit(f"{kind}_"), F.date_format(when, STAMP))


def new_batch_id(kind: str, when: dt.datetime | None = None) -> str:
    """One batch id for a whole run: ``{kind}_{yyyyMMdd_HHmmss}`` of ``when``,
    or a random UUID when no time is given. It is made once on the driver and
    passed as a literal, since Spark's ``uuid()`` would give every row its own."""
    if when is None:
        return str(uuid.uuid4())
    return f"{kind}_{when:%Y%m%d_%H%M%S}"


def stamped_name(pattern: str, when: dt.datetime) -> str:
    """Output name with ``{timestamp}`` replaced by the run's time stamp."""
    return pattern.replace("{timestamp}", f"{when:%Y%m%d_%H%M%S}")
