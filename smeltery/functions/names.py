"""Helpers for column names from source files, which may contain any character."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote `name` as an identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def resolve_name_collisions(
    requested_names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map each requested name to a unique name that does not collide with `taken`.

    Spark column names are case-insensitive, so a source column `Status` cannot be stored alongside
    `status`. Colliding names are suffixed with `_extra` until unique; all others are unchanged.
    """
    used_names = {name.lower() for name in taken}
    name_mapping = {}
    for name in sorted(requested_names):
        candidate = name
        while candidate.lower() in used_names:
            candidate += "_extra"
        used_names.add(candidate.lower())
        name_mapping[name] = candidate
    return name_mapping
