"""Purchase-funnel stages.

A traffic row belongs to the purchase flow only when its page path is exactly
``subdomain + host + suffix`` for one of four suffixes. Query strings,
trailing slashes, other hosts and case variants are not part of the flow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HOST = ".taquilla.example"

# Funnel stages in order: (path suffix, stage name, stage number).
STAGES = [
    ("/", "Inicio", 1),
    ("/info", "Info", 2),
    ("/pay", "Checkout", 3),
    ("/finish", "Pago", 4),
]
STAGE_NAMES = [name for _, name, _ in STAGES]


def stage_no(subdomain: Column, page_path: Column, host: str = DEFAULT_HOST) -> Column:
    """Stage number 1..4 of a purchase-flow path, null for any other path."""
    expr = None
    for suffix, _, number in STAGES:
        cond = page_path == F.concat(subdomain, F.lit(host + suffix))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def stage_name(number: Column) -> Column:
    expr = None
    for _, name, num in STAGES:
        expr = F.when(number == num, F.lit(name)) if expr is None else expr.when(number == num, F.lit(name))
    return expr


def stage_array() -> Column:
    """The four stages as an array of structs, for exploding beside each key."""
    return F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(num).alias("stage_no"))
                     for _, name, num in STAGES])
