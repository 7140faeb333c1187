"""SQL text for embedded lookups: one expression string is parsed in a single call,
instead of one client round trip per literal, which matters for tables of hundreds of
entries. ``IN`` lists become hashed sets in the optimized plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def string(s: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def member(x: str, values: Iterable[str]) -> str:
    """TRUE when x is one of values; FALSE for NULL x or no values."""
    vals = sorted(set(values))
    if not vals:
        return "false"
    return f"coalesce({x} IN ({', '.join(string(v) for v in vals)}), false)"


def string_map(pairs: Mapping[str, str]) -> str:
    return "map(" + ", ".join(f"{string(k)}, {string(v)}" for k, v in sorted(pairs.items())) + ")"


def int_map(pairs: Mapping[str, int]) -> str:
    return "map(" + ", ".join(f"{string(k)}, {int(v)}" for k, v in sorted(pairs.items())) + ")"


def nested_string_map(pairs: Mapping[str, Mapping[str, str]]) -> str:
    return "map(" + ", ".join(f"{string(k)}, {string_map(v)}" for k, v in sorted(pairs.items())) + ")"
