"""Caller-supplied Python rules as column functions.

The package's own rules are native expressions.  When a team must plug in a
rule that only exists as Python code, it runs as an Arrow-batched UDF: rows
cross to Python in columnar batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F


def python_scalar_udf(fn: Callable, return_type: str = "string"):
    """Wrap ``fn`` (one value in, one value out) as an Arrow-batched UDF."""
    return F.udf(fn, return_type, useArrow=True)
