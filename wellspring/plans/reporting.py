"""Counts a job reports about itself, gathered without extra passes.

Counters are attached with ``DataFrame.observe``: Spark computes them while
the job's own action runs, and they are logged when it finishes.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation

from wellspring.session import written

log = logging.getLogger("wellspring")

# The latest observation of each job, readable once the job's action ran.
OBSERVATIONS: dict[str, Observation] = {}


def observed(df: DataFrame, name: str, metrics: dict[str, Column]) -> DataFrame:
    """Attach named counters to ``df``; read them with :func:`report`."""
    obs = Observation(name)
    OBSERVATIONS[name] = obs
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()])


def report(name: str) -> dict:
    """Counters of the last finished run of job ``name``."""
    values = OBSERVATIONS[name].get
    log.info("%s: %s", name, values)
    return values


def reported(df: DataFrame, name: str) -> DataFrame:
    """Write the result of job ``name``, log its counters and return the table."""
    table = written(df, name)
    report(name)
    return table
