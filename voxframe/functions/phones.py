"""Phone-number and SIP-address normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxframe.functions.text import strip

# Dial codes tried when matching numbers without a country hint.
DEFAULT_DIAL_CODES = ("91", "1", "44")


def pstn_digits(col: str | Column) -> Column:
    """Digits left after removing white space, ``-``, ``(``, ``)`` and one leading ``+``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, r"[\s\-()]", ""), r"^\+", "")


def sip_uri(raw: Column) -> Column:
    """A SIP address in lower case but for the user before ``@``, without its scheme's default port."""
    low, at = F.lower(raw), F.instr(raw, "@")
    user_from = F.instr(raw, ":") + 1
    cased = F.when(at > user_from, F.concat(
        F.substring(low, F.lit(1), user_from - 1), F.substring(raw, user_from, at - user_from), F.substring(low, at, F.length(raw)),
    )).otherwise(low)
    port = F.when(low.startswith("sips:"), F.lit(":5061")).otherwise(F.lit(":5060"))
    return F.regexp_replace(cased, F.concat(port, F.lit(r"(?=[;?]|\z)")), F.lit(""))


def normalize_address(col: str | Column, dial_code: str | None = None) -> tuple[Column, Column]:
    """Canonical address and its kind: ``sip_uri``, ``pstn`` or ``sip_extension``.

    A number that doesn't start with ``dial_code`` gets it in place of any
    leading zeros, if 8 to 15 digits result.
    """
    raw = strip(col)
    digits = pstn_digits(raw)
    number = digits.rlike(r"\A[0-9]{8,15}\z")
    if dial_code:
        local = F.concat(F.lit(dial_code), F.regexp_replace(digits, "^0+", ""))
        digits = F.when(~digits.startswith(dial_code) & F.length(local).between(8, 15), local).otherwise(digits)
    is_sip = F.lower(raw).rlike(r"\Asips?:")
    kind = F.when(is_sip, "sip_uri").when(number, "pstn").otherwise("sip_extension")
    return F.when(is_sip, sip_uri(raw)).when(number, F.concat(F.lit("+"), digits)).otherwise(F.lower(raw)), kind


def match_keys(cleaned: Column, dial_codes=DEFAULT_DIAL_CODES) -> Column:
    """Forms another number may take to denote ``cleaned``: itself, or prefixed with a dial code
    (optionally after dropping one leading zero)."""
    forms = [cleaned]
    for code in dial_codes:
        forms.append(F.concat(F.lit(code), cleaned))
        forms.append(F.when(cleaned.startswith("0"), F.concat(F.lit(code), F.substring(cleaned, 2, 1 << 30))))
    return F.array_distinct(F.array_compact(F.array(*forms)))
