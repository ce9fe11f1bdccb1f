"""A plain reading of snapshot files with Python's json module, to check the
snapshot reader against. An error row keeps the envelope's year and view."""

from __future__ import annotations

import fnmatch
import json

FIELDS = ["rank", "name", "country", "university_url", "url", "link", "detail_url", "overall_score",
          "teaching_score", "research_score", "citations_score", "industry_income_score",
          "international_outlook_score"]
# Keys holding the record list, in the order they are tried.
LIST_KEYS = ["rankings", "data", "universities", "results"]


def typed(record: dict) -> list:
    """Record fields by name; a value of the wrong JSON type is None."""
    out = []
    for f in FIELDS:
        v = record.get(f)
        if f == "rank":
            out.append(v if isinstance(v, int) and not isinstance(v, bool) else None)
        elif f.endswith("_score"):
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return out


def _error(path, year=None, view=None):
    return [(path, None, *[None] * len(FIELDS), year, view, "E")]


def scan(path: str, content: str) -> list[tuple]:
    """(path, pos, fields..., year, view, error) rows of one file."""
    name = path.rsplit("/", 1)[-1]
    if not fnmatch.fnmatchcase(name, "rankings_*.json") or name == "rankings_summary.json":
        return []
    try:
        doc = json.loads(content)
    except ValueError:
        return _error(path)
    year = view = None
    if isinstance(doc, list):
        items = doc
    elif isinstance(doc, dict):
        y, v = doc.get("year"), doc.get("view")
        year = y if isinstance(y, str) else None
        view = v if isinstance(v, str) else None
        if doc.get("success") is False:
            return _error(path, year, view)
        items = next((doc[k] for k in LIST_KEYS if isinstance(doc.get(k), list)), None)
        if items is None:
            items = next((v for v in doc.values() if isinstance(v, list)), None)
        if items is None:
            items = list(doc.values()) if all(isinstance(x, dict) for x in doc.values()) else [doc]
    else:
        return _error(path)
    return [(path, pos, *typed(item), year, view, None) for pos, item in enumerate(items) if isinstance(item, dict)]
