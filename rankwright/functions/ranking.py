"""Typing of league-table cells: rank, score and profile link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "no score" in a league table cell.
SCORE_PLACEHOLDERS = ["", "n/a", "–", "N/A", "-"]

DEFAULT_BASE = "https://rankings.example.org"


def _int_or_null(s: Column) -> Column:
    return F.when(s.rlike(r"^\s*[+-]?[0-9]+\s*$"), s.try_cast("int"))


def parse_rank(c: Column) -> Column:
    """Rank cell text (already stripped) to an integer.

    With an ASCII hyphen (a band such as ``401-500``) the first digit run is the
    rank; otherwise one leading ``=`` (a tie) is dropped and the rest must be an
    integer. En-dash bands, ``1501+`` and words give null.
    """
    band = F.regexp_extract(c, r"=?([0-9]+)", 1)
    plain = F.when(c.startswith("="), F.substring(c, 2, 1 << 30)).otherwise(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("int"))
        .when(c.contains("-"), F.when(band != "", band.try_cast("int")))
        .otherwise(_int_or_null(plain))
    )


def parse_score(c: Column) -> Column:
    """Score cell text (already stripped) to a double.

    Placeholders give null. Otherwise every character but digits and dots is
    deleted and the rest read as a number, so ``42%`` is 42.0, ``98,5`` is
    985.0 and a range ``10–20`` reads as 1020.0.
    """
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(
        c.isNotNull() & ~c.isin(SCORE_PLACEHOLDERS) & digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"),
        digits.try_cast("double"),
    )


def absolute_url(link: Column, base: str | Column = DEFAULT_BASE) -> Column:
    """Resolve a profile link against the site base.

    ``/x`` becomes base + ``/x``; text starting with ``http`` is kept; other
    non-empty text becomes base + ``/`` + text; null and empty stay as they are.
    """
    b = base if isinstance(base, Column) else F.lit(base)
    return (
        F.when(link.isNull() | (link == ""), link)
        .when(link.startswith("/"), F.concat(b, link))
        .when(link.startswith("http"), link)
        .otherwise(F.concat(b, F.lit("/"), link))
    )


def ranking_page_url(year: Column, view: Column, base: str) -> Column:
    """Results page of one edition: ``{base}/{year}/world-ranking/results?view={view}``."""
    return F.format_string(f"{base.replace('%', '%%')}/%s/world-ranking/results?view=%s", year, view)
