"""Text templates with ``{{ placeholders }}``, compiled once and filled for many contexts.

``{{ a.b }}`` is a path into the context; a missing value is empty and an object
is written as JSON.  ``{{ name | fallback:Text }}`` gives a default, which is the
title-cased path without ``:Text``; any other word after the bar is itself the
default.  ``{{ current_time }}`` and ``{{ current_weekday }}`` take a zone after
an underscore, and without one use the first zone that the template names.  The
two characters ``\\n`` become a newline.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable
from functools import lru_cache
from typing import Any
from zoneinfo import ZoneInfo

CLOCKS = {"current_time": "%Y-%m-%d %H:%M:%S %Z", "current_weekday": "%A"}
Part = Callable[[Any, _dt.datetime], str]


def _pieces(template: str) -> list[tuple[str, str | None]]:
    """Literal text, each with the content of the placeholder after it."""
    out, kept, at = [], 0, 0
    while (start := template.find("{{", at)) >= 0 and (stop := template.find("}}", start + 2)) >= 0:
        inside = template[start + 2 : stop]
        name, bar, default = inside.partition("|")
        if not name or "}" in inside or (bar and not default.partition(":")[0].strip()):
            at = start + 1
            continue
        out.append((template[kept:start], inside))
        kept = at = stop + 2
    return [*out, (template[kept:], None)]


def _clock(name: str) -> tuple[str, str] | None:
    """Format and zone name if the placeholder is a built-in time."""
    for word, shown in CLOCKS.items():
        if name == word or name.startswith(word + "_"):
            return shown, name[len(word) + 1 :]
    return None


def _time_part(shown: str, zone: str) -> Part | None:
    try:
        place = ZoneInfo(zone or "UTC")
    except (ValueError, OSError, KeyError):
        return None
    return lambda context, now: now.astimezone(place).strftime(shown)


def _value_part(name: str, default: str) -> Part:
    keys = name.split(".")

    def fill(context: Any, now: _dt.datetime) -> str:
        value = context
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        if value is None or value == "":
            return default
        return json.dumps(value) if isinstance(value, (dict, list)) else str(value)

    return fill


@lru_cache(maxsize=4096)
def compiled(template: str) -> tuple[str | Part, ...]:
    pieces = _pieces(template)
    clocks = [_clock(inside.partition("|")[0].strip()) for _, inside in pieces if inside is not None]
    named = next((c[1] for c in clocks if c and c[1]), "")
    parts: list[str | Part] = []
    for text, inside in pieces:
        parts.append(text)
        if inside is None:
            continue
        name, _, rest = inside.partition("|")
        word, colon, given = (x.strip() for x in rest.partition(":"))
        name = name.strip()
        default = (given if colon else name.title()) if word == "fallback" else word
        clock = _clock(name)
        parts.append((clock and _time_part(clock[0], clock[1] or named)) or _value_part(name, default))
    return tuple(parts)


def render(template: str | None, context: dict, now: _dt.datetime) -> str | None:
    """Fill one template from ``context`` at the instant ``now`` (aware, UTC)."""
    if not template:
        return template
    return "".join(p if isinstance(p, str) else p(context, now) for p in compiled(template)).replace("\\n", "\n")


def render_json(template: Any, context: dict, now: _dt.datetime) -> Any:
    """Fill every string inside a JSON value, keys included."""
    if isinstance(template, str):
        return render(template, context, now)
    if isinstance(template, list):
        return [render_json(item, context, now) for item in template]
    if isinstance(template, dict):
        return {render(key, context, now): render_json(item, context, now) for key, item in template.items()}
    return template
