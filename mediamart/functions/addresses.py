"""Internet addresses as strings of bits, so that a network's prefix is a prefix of the string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def _bits(number: Column, base: int, width: int) -> Column:
    return F.lpad(F.conv(number, base, 2), width, "0")


def _groups(part: Column) -> Column:
    return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":", -1))


def address_bits(ip: Column | str) -> Column:
    """The 32 bits of an IPv4 address or the 128 of an IPv6 one, as text; null for anything else.

    All spellings of an address give the same bits. IPv4 numbers with leading
    zeros are refused, as some programs read them as octal.
    """
    text = F.col(ip) if isinstance(ip, str) else ip
    octets = [F.regexp_extract(text, rf"(?:^|:){_IPV4}$", i) for i in range(1, 5)]
    last = F.concat(*(_bits(octet, 10, 8) for octet in octets))
    # The last 32 bits of an IPv6 address may be written like an IPv4 address.
    ends_in_ipv4 = text.rlike(rf":{_IPV4}$")
    tail = F.concat_ws(":", *(F.conv(F.substring(last, at, 16), 2, 16) for at in (1, 17)))
    plain = F.when(ends_in_ipv4, F.concat(F.regexp_extract(text, r"^(.*:)[^:]*$", 1), tail)).otherwise(text)
    halves = F.split(plain, "::", -1)
    left, right = _groups(halves[0]), F.when(F.size(halves) == 2, _groups(F.get(halves, F.lit(1)))).otherwise(F.array())
    missing = 8 - F.size(left) - F.size(right)
    groups = F.concat(left, F.array_repeat(F.lit("0"), missing), right)
    complete = F.when(F.size(halves) == 2, missing >= 1).otherwise((F.size(halves) == 1) & (missing == 0))
    valid = complete & F.forall(groups, lambda group: group.rlike("^[0-9A-Fa-f]{1,4}$"))
    ipv6 = F.array_join(F.transform(groups, lambda group: _bits(group, 16, 16)), "")
    return F.when(text.rlike(rf"^{_IPV4}$"), last).when(text.contains(":") & valid, ipv6)
