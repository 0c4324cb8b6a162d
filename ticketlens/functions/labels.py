"""Display labels and value groupings.

Labels replace whole values, case-sensitively; anything not listed passes
through unchanged (nulls included). Callers may pass their own mappings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes grouped as point-of-sale ("Insiders") and retired ("Inactivos") methods.
INSIDER_CODES = ["PosCard", "PosCash"]
INACTIVE_CODES = ["Paypal", "HouseDeposit", "Deposit", "TicketBooth", "Innova"]

# Spanish labels of payment codes.
PAYMENT_LABELS = {"Banwire": "Tarjeta de crédito", "PhysicalTicket": "Boleto físico", "Cash": "Efectivo"}

# Spanish labels of buyer genders.
GENDER_LABELS = {"female": "Mujeres", "male": "Hombres"}

# Spanish labels of traffic media.
MEDIUM_LABELS = {
    "(none)": "Directo",
    "referral": "Referido",
    "organic": "Orgánico",
    "paid social": "Paid Social",
    "sendgrid": "Sendgrid",
}

# Spanish label of direct traffic in the source/medium breakdown.
SOURCE_MEDIUM_LABELS = {"(direct) / (none)": "directo"}

# Cohort names: the focal event itself and its pooled comparable events.
OWN_COHORT = "Este evento"
PEER_COHORT = "Similares"

# Label of the pie slice that sums every source/medium past the top n.
OTHERS_LABEL = "otros fuentes/medios"


def relabel(column: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; pass every other value through."""
    expr = None
    for old, new in mapping.items():
        expr = F.when(column == F.lit(old), F.lit(new)) if expr is None else expr.when(column == F.lit(old), F.lit(new))
    return column if expr is None else expr.otherwise(column)


def payment_code(method: Column) -> Column:
    """Payment group: the text between the first and second ``::``.

    A method without ``::`` falls in group ``''``. Point-of-sale and retired
    codes collapse to one group each; every other code is its own group,
    compared exactly (``banwire`` and ``Banwire `` stay apart).
    """
    code = F.split_part(method, F.lit("::"), F.lit(2))
    return (F.when(code.isin(*INSIDER_CODES), F.lit("Insiders"))
            .when(code.isin(*INACTIVE_CODES), F.lit("Inactivos"))
            .otherwise(code))


def payment_label(code: Column, mapping: Mapping[str, str] = PAYMENT_LABELS) -> Column:
    return relabel(code, mapping)


def tab_label(name: Column, count: Column) -> Column:
    """Legend label: name, a tab, then the count in decimal digits."""
    return F.concat(name, F.lit("\t"), count.cast("string"))
