"""Address parsing and the two weighted address distances used by attribution.

Addresses are parsed once per row, before any join, into parts that the
distance expressions combine after the join. Distances are computed as exact
integers so that ranking and tie-breaking never depend on floating point:

* IPv4: ``1000*d1^2 + 100*d2^2 + 10*d3^2 + d4^2`` over octet differences; the
  reported distance is its square root.
* Everything else: the address is split at ':' after dropping trailing empty
  parts; part i contributes ``w_i * levenshtein`` with
  ``w = 1000, 100, 10, 1, 0.1, 0.01, 0.001, 0.0001`` and later parts weigh 0.
  The integer form counts in units of 0.0001.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.functions.logs import is_ipv4

# Per-octet weights of the squared IPv4 distance, first octet first.
IPV4_OCTET_WEIGHTS = (1000, 100, 10, 1)

# Per-part weights of the non-IPv4 distance in units of 0.0001
# (1000, 100, 10, 1, 0.1, 0.01, 0.001, 0.0001); parts beyond the eighth weigh 0.
SEGMENT_WEIGHT_UNITS = (10_000_000, 1_000_000, 100_000, 10_000, 1_000, 100, 10, 1)
SEGMENT_UNIT = 10_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_octets(ip: Column | str) -> Column:
    """Array of the four octets as INT for a valid IPv4 address, else null."""
    ip = _col(ip)
    octets = F.transform(F.split(ip, r"\."), lambda o: o.cast("int"))
    return F.when(is_ipv4(ip), octets)


def segments(ip: Column | str) -> Column:
    """Parts of an address split at ':' with trailing empty parts dropped.

    Text made only of colons has no parts; text without ':' (also '') is one part.
    """
    ip = _col(ip)
    stripped = F.regexp_replace(ip, r":+\z", "")
    return (
        F.when(ip.isNull(), F.lit(None))
        .when((stripped == "") & (ip != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ":", -1))
    )


def ipv4_squared_distance(conv_octets: Column | str, click_octets: Column | str) -> Column:
    """Exact weighted squared octet distance as BIGINT."""
    a, b = _col(conv_octets), _col(click_octets)
    terms = []
    for i, w in enumerate(IPV4_OCTET_WEIGHTS):
        diff = (a[i] - b[i]).cast("bigint")
        terms.append(F.lit(w).cast("bigint") * diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def segment_distance_units(conv_parts: Column | str, click_parts: Column | str) -> Column:
    """Weighted per-part Levenshtein distance in units of 0.0001, as BIGINT.

    Meant for part arrays of equal length; missing parts contribute 0.
    """
    a, b = _col(conv_parts), _col(click_parts)
    total = None
    for i, w in enumerate(SEGMENT_WEIGHT_UNITS):
        lev = F.levenshtein(F.get(a, i), F.get(b, i))
        term = F.lit(w).cast("bigint") * F.coalesce(lev, F.lit(0)).cast("bigint")
        total = term if total is None else total + term
    return total


def address_family_key(ip: Column | str) -> Column:
    """Join key that makes two addresses comparable: -1 for IPv4, else the part count.

    Two addresses have a defined distance exactly when their keys are equal.
    """
    ip = _col(ip)
    return F.when(is_ipv4(ip), F.lit(-1)).otherwise(F.size(segments(ip)))
