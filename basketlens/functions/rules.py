"""Churn flags and risk label sets as Spark column expressions.

Three flags and three label sets are in use, and they deliberately disagree at
their edges (for example a lapsed customer with exactly 300 of spend is neither
a low nor a high spender).  Each keeps its own name so reports stay faithful to
the rule they were defined with.  A rule set is data: an ordered list of
``(label, predicate)`` pairs plus a default, evaluated first match wins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

R, FREQ, M = "recency_days", "frequency", "monetary"

Predicate = Callable[[Column, Column, Column], Column]


def churn(r: Column | None = None, f: Column | None = None) -> Column:
    """CHURN: inactive for more than 90 days with fewer than 5 invoices."""
    r = F.col(R) if r is None else r
    f = F.col(FREQ) if f is None else f
    return (r > 90) & (f < 5)


def lapsed_low(r=None, f=None, m=None) -> Column:
    """LAPSED_LOW: churned twice-or-less buyer who spent under 300."""
    r, f, m = _rfm(r, f, m)
    return (r > 90) & (f <= 2) & (m < 300)


def lapsed_high(r=None, f=None, m=None) -> Column:
    """LAPSED_HIGH: churned twice-or-less buyer who spent over 300."""
    r, f, m = _rfm(r, f, m)
    return (r > 90) & (f <= 2) & (m > 300)


def _rfm(r, f, m):
    return (
        F.col(R) if r is None else r,
        F.col(FREQ) if f is None else f,
        F.col(M) if m is None else m,
    )


# Rule set A (churn job): High, Medium, Low Risk.
RULE_SET_A: tuple[Sequence[tuple[str, Predicate]], str] = (
    [
        ("High Risk", lambda r, f, m: lapsed_low(r, f, m)),
        ("Medium Risk", lambda r, f, m: (r > 60) & (f <= 4)),
    ],
    "Low Risk",
)

# Rule set B (high-value report): Critical, High, Moderate, Lower Risk.
RULE_SET_B: tuple[Sequence[tuple[str, Predicate]], str] = (
    [
        ("Critical Risk", lambda r, f, m: (r > 180) & (f < 5) & (m > 500)),
        ("High Risk", lambda r, f, m: (r > 90) & (f < 5) & (m > 500)),
        ("Moderate Risk", lambda r, f, m: (r > 90) & (f < 8)),
    ],
    "Lower Risk",
)

# Rule set C (per-country top risk): Critical, Moderate, Low Risk.
RULE_SET_C: tuple[Sequence[tuple[str, Predicate]], str] = (
    [
        ("Critical Risk", lambda r, f, m: lapsed_high(r, f, m)),
        ("Moderate Risk", lambda r, f, m: (r > 60) & (f <= 4)),
    ],
    "Low Risk",
)

# Base of the numeric risk score per rule set A label.
RISK_SCORE_BASE = {"High Risk": 3.0, "Medium Risk": 2.0, "Low Risk": 1.0}


def label(rule_set, r=None, f=None, m=None) -> Column:
    """Label of the first matching rule, else the rule set's default."""
    rules, default = rule_set
    r, f, m = _rfm(r, f, m)
    expr = None
    for name, pred in rules:
        cond = pred(r, f, m)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def risk_score(risk: Column | None = None, r=None, f=None, m=None) -> Column:
    """``base(risk) + r/30 + 1/(f+1) + (1.5 if m < 100 else 1.0)`` in double arithmetic."""
    risk = F.col("risk") if risk is None else risk
    r, f, m = _rfm(r, f, m)
    base = None
    for name, value in RISK_SCORE_BASE.items():
        base = F.when(risk == name, F.lit(value)) if base is None else base.when(risk == name, F.lit(value))
    base = base.otherwise(F.lit(RISK_SCORE_BASE["Low Risk"]))
    return (
        base
        + r.cast("double") / F.lit(30.0)
        + F.lit(1.0) / (f.cast("double") + F.lit(1.0))
        + F.when(m < 100, F.lit(1.5)).otherwise(F.lit(1.0))
    )


def flag(cond: Column) -> Column:
    """A 0/1 integer flag from a condition; null counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
