"""Shared audiences, busy networks and lasting trends, against plain versions of each."""

from __future__ import annotations

import random
from collections import defaultdict
from ipaddress import ip_address, ip_network
from itertools import combinations

import numpy as np
import pytest

from mediamart.functions.addresses import address_bits
from mediamart.plans import networks, trends
from mediamart.plans.sql_parts import dedupe_latest_sql, instant_sql
from tests.conftest import data_dir
from tests.oracle import duck


ADDRESSES = [
    "1.2.3.4", "255.255.255.255", "0.0.0.0", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", " 1.2.3.4", "", "junk", "::", "::1",
    "1::", "2001:DB8::A", "2001:db8:0:0:0:0:0:a", "2001:0db8::000a", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7", "1::2:3:4:5:6:7:8", "1::2::3", ":::", "1:::2", ":1", "1:", "12345::", "g::", "::ffff:10.1.2.3",
    "1:2:3:4:5:6:10.1.2.3", "1:2:3:4:5:6:7:10.1.2.3", "::10.1.2.300", "10.1.2.3::", None,
]


def _bits(text: str | None) -> str | None:
    try:
        address = ip_address(text or "")
    except ValueError:
        return None
    return f"{int(address):0{address.max_prefixlen}b}"


def test_spellings_of_addresses(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string").select("ip", address_bits("ip").alias("bits")).collect()
    assert {r["ip"]: r["bits"] for r in rows} == {a: _bits(a) for a in ADDRESSES}


def _plain_ranges(events: list[tuple[str, str]], one_in: int) -> set[tuple]:
    """Every range of every length, from the narrowest to the widest."""
    events = [(ip_address(ip), viewer) for ip, viewer in events if _bits(ip)]
    left = defaultdict(set)
    for i, (address, _) in enumerate(events):
        left[address.max_prefixlen].add(i)
    found = set()
    for width, rest in left.items():
        for length in range(width, -1, -1):
            ranges = defaultdict(list)
            for i, (address, viewer) in enumerate(events):
                if address.max_prefixlen == width:
                    ranges[ip_network((address, length), strict=False)].append(i)
            for network, inside in ranges.items():
                own = rest.intersection(inside)
                if len(own) * one_in >= len(events):
                    viewers = {events[i][1] for i in inside} - {None}
                    found.add((str(network.network_address), length, len(inside), len(own), len(viewers)))
                    rest -= own
    return found


def test_networks_equal_a_count_of_every_length(spark):
    draw = random.Random(5)
    # Made-up addresses: a crawler, an office, a scattered audience, and IPv6 homes.
    events = [("10.0.0.7", "crawler")] * 40
    events += [(f"10.0.1.{draw.randrange(64)}", f"o{draw.randrange(9)}") for _ in range(60)]
    events += [(f"{draw.randrange(256)}.{draw.randrange(256)}.1.1", None) for _ in range(80)]
    events += [(f"2001:db8:{draw.randrange(4):x}::{draw.randrange(999):X}", f"h{draw.randrange(30)}") for _ in range(70)]
    events += [("junk", "x"), (None, "x")]
    df = spark.createDataFrame(events, "ip string, visitor_key string")
    for one_in in (4, 10, 25):
        assert set(map(tuple, networks.address_ranges(df, one_in).collect())) == _plain_ranges(events, one_in)
    assert networks.address_ranges(df.where("false")).isEmpty()


def test_networks_of_landed_events(spark):
    root = data_dir("odd")
    events = duck(root).execute(f"SELECT ip, visitor_key FROM {dedupe_latest_sql()}").fetchall()
    assert set(map(tuple, networks.busy_address_ranges(spark, root).collect())) == _plain_ranges(events, 200)


def _cheapest_split(plays: np.ndarray, shortest: int) -> list[int]:
    days = len(plays)
    price = 3 * np.log(days) * np.mean(np.diff(plays) ** 2) / 2
    splits = []
    for count in range(days // shortest):
        for inner in combinations(range(shortest, days - shortest + 1), count):
            edges = [0, *inner, days]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((plays[a:b] - plays[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:], strict=False))
                splits.append((round(cost, 6), len(edges), edges[:-1]))
    return min(splits)[2]


@pytest.mark.parametrize("seed", range(40))
def test_periods_equal_the_cheapest_of_all_splits(seed):
    draw = np.random.default_rng(seed)
    levels = np.repeat(draw.integers(0, 12, 4), draw.integers(1, 7, 4))
    plays = levels + draw.integers(0, 1 + seed % 3, len(levels))
    if len(plays) >= 6:
        assert trends.period_starts(plays, shortest=3) == _cheapest_split(plays, 3)


def test_lasting_shifts_are_found_and_steady_series_left_alone(spark):
    rows = []
    for day in range(1, 31):
        # Made-up series: one video triples on the 16th, one is steady, one is only five days old.
        plays = {"shift": 3 if day < 16 else 9, "steady": 4 + day % 2, "young": 2 * (day <= 5)}
        rows += [(media_id, f"2025-03-{day:02}T10:00:00Z") for media_id, n in plays.items() for _ in range(n + (day % 3 == 0) * (n > 2))]
    rows += [(None, "2025-03-01T10:00:00Z"), ("steady", "junk")]
    got = trends.trend_changes(spark.createDataFrame(rows, "media_id string, received_at string")).orderBy("media_id", "first_day").collect()
    assert [(r["media_id"], r["first_day"].day, r["last_day"].day) for r in got] == [
        ("shift", 1, 15), ("shift", 16, 30), ("steady", 1, 30), ("young", 1, 5),
    ]
    assert got[0]["change"] is None and got[1]["change"] == pytest.approx(6.0)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_periods_cover_every_play_of_a_video(spark, dataset):
    root = data_dir(dataset)
    got = defaultdict(list)
    for r in trends.play_trend_changes(spark, root).collect():
        got[r["media_id"]].append(r)
    want = duck(root).execute(
        f"SELECT media_id, min(d), max(d), count(*) FROM (SELECT media_id, CAST({instant_sql('received_at')} AS DATE) AS d "
        f"FROM {dedupe_latest_sql()}) WHERE media_id IS NOT NULL AND d IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for media_id, first, last, plays in want:
        periods = sorted(got[media_id], key=lambda r: r["first_day"])
        assert (periods[0]["first_day"], periods[-1]["last_day"]) == (first, last)
        assert all((b["first_day"] - a["last_day"]).days == 1 for a, b in zip(periods, periods[1:], strict=False))
        days = [(r["last_day"] - r["first_day"]).days + 1 for r in periods]
        assert sum(n * r["mean_plays"] for n, r in zip(days, periods, strict=True)) == pytest.approx(plays)
