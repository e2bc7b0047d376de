"""Sector display groups of the dashboard sidebar.

Each watched company carries a free-text sector.  The dashboard folds those
into six display groups with ordered, case-sensitive substring rules; the
first rule that matches wins and a NULL sector counts as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.columns import col_of

# Display groups in sidebar order, with the substrings that select them.
# (group, contains any of, unless it contains any of); the last group takes
# everything else.
SECTOR_RULES: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = [
    ("메모리", ("메모리",), ("컨트롤러",)),
    ("파운드리", ("파운드리", "화합물"), ()),
    ("팹리스(비메모리)", ("팹리스", "IP", "컨트롤러"), ()),
    ("후공정(OSAT)", ("OSAT",), ()),
    ("AI서버 / EMS", ("서버", "EMS", "ODM"), ()),
]
OTHER_GROUP = "기타"


def _rule_test(text: Column, any_of: tuple[str, ...], none_of: tuple[str, ...]) -> Column:
    hit = F.lit(False)
    for s in any_of:
        hit = hit | text.contains(s)
    for s in none_of:
        hit = hit & ~text.contains(s)
    return hit


def sector_group(sector: str | Column, rules=SECTOR_RULES, other: str = OTHER_GROUP) -> Column:
    """The display group of a sector text."""
    text = F.coalesce(col_of(sector), F.lit(""))
    out = None
    for group, any_of, none_of in rules:
        test = _rule_test(text, any_of, none_of)
        out = F.when(test, F.lit(group)) if out is None else out.when(test, F.lit(group))
    return out.otherwise(F.lit(other))


def group_order(sector: str | Column, rules=SECTOR_RULES) -> Column:
    """1-based position of the sector's group in display order."""
    text = F.coalesce(col_of(sector), F.lit(""))
    out = None
    for i, (_, any_of, none_of) in enumerate(rules, start=1):
        test = _rule_test(text, any_of, none_of)
        out = F.when(test, F.lit(i)) if out is None else out.when(test, F.lit(i))
    return out.otherwise(F.lit(len(rules) + 1))
