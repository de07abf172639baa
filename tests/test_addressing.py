"""Prefix fill against a brute-force count, and primary addresses that change owner; all rows are made up."""

from __future__ import annotations

import ipaddress
import random

from invsync.plans import addressing


def fill_by_hand(prefixes: list, addresses: list) -> set:
    hosts = {ipaddress.ip_address(a.split("/")[0]) for a in addresses if "/" in a and a[0] != "x"}
    networks = {}
    for number, text in sorted(prefixes):
        if text != "junk":
            networks.setdefault(ipaddress.ip_network(text, strict=False), (number, text))
    inside = {n: {h for h in hosts if h.version == n.version and h in n} for n in networks}
    longest = [max((n for n in networks if h in inside[n]), key=lambda n: n.prefixlen, default=None) for h in hosts]
    return {(*networks[n], longest.count(n), len(inside[n])) for n in networks} | {(None, None, longest.count(None), longest.count(None))}


def test_fill_equals_a_count_of_every_pair(spark):
    dice = random.Random(3)
    v4 = [f"10.{dice.randrange(4)}.{dice.randrange(256)}.{dice.randrange(256)}" for _ in range(300)]
    v6 = [f"2001:db8:{dice.randrange(4):x}::{dice.randrange(99):x}" for _ in range(100)]
    addresses = [f"{h}/{dice.choice([24, 32])}" for h in v4] + [f"{h}/64" for h in v6] + [f"{v4[0]}/8", "10.0.0.1", "x/24", "2001:DB8::1/128"]
    texts = [f"{h}/{dice.randrange(9, 33)}" for h in v4[:60]] + [f"{h}/{dice.randrange(30, 129)}" for h in v6[:30]]
    prefixes = list(enumerate([*texts, "10.0.0.0/8", "10.9.9.9/8", "2001:db8::/32", "192.0.2.0/24", "junk"]))
    found = addressing.fill_of_prefixes(
        spark.createDataFrame(prefixes, "id bigint, prefix string"), spark.createDataFrame([(a,) for a in addresses], "address string")
    )
    assert {tuple(r) for r in found.collect()} == fill_by_hand(prefixes, addresses)


def test_no_prefixes_and_no_addresses(spark):
    empty, one = spark.createDataFrame([], "id bigint, prefix string"), spark.createDataFrame([("10.0.0.1/32",)], "address string")
    assert [tuple(r) for r in addressing.fill_of_prefixes(empty, one).collect()] == [(None, None, 1, 1)]
    assert [tuple(r) for r in addressing.fill_of_prefixes(empty, one.limit(0)).collect()] == [(None, None, 0, 0)]


def test_pointer_is_cleared_only_when_the_address_leaves_the_device(spark):
    attached = spark.createDataFrame(
        [
            ("lb1", 0, 0, "p1", ["10.0.0.1/24", "10.0.0.2/24"]),  # from device 1, and from another port of device 9
            ("lb1", 0, 1, "p3", ["10.0.0.3/24"]),  # stays on its port
            ("lb2", 0, 0, "p1", ["10.0.0.4/24"]),  # this balancer failed to merge
            ("lb3", 0, 0, "p1", ["2001:db8::5/64"]),  # a new balancer
        ],
        "source_url string, page int, pos int, name string, addresses array<string>",
    )
    owners = spark.createDataFrame(
        [("lb1", "noop", 9), ("lb2", "error", None), ("lb3", "created", None)], "source_url string, outcome string, device_id bigint"
    )
    devices = spark.createDataFrame([(1, 101, 105), (9, 102, None), (4, 104, None)], "id bigint, primary_ip4 bigint, primary_ip6 bigint")
    interfaces = spark.createDataFrame([(11, 1, "e1"), (92, 9, "p2"), (93, 9, "p3"), (41, 4, "e1")], "id bigint, device_id bigint, name string")
    port = "dcim.interface"
    addresses = spark.createDataFrame(
        [(101, "10.0.0.1/24", port, 11), (102, "10.0.0.2/24", port, 92), (103, "10.0.0.3/24", port, 93), (104, "10.0.0.4/24", port, 41), (105, "2001:db8::5/64", port, 11)],
        "id bigint, address string, assigned_object_type string, assigned_object_id bigint",
    )
    moves = addressing.primary_moves(attached, owners, devices, interfaces, addresses)
    assert {tuple(r) for r in moves.collect()} == {(1, "primary_ip4", 101, True), (9, "primary_ip4", 102, False), (1, "primary_ip6", 105, True)}
    after = addressing.clear_moved_pointers(devices, moves)
    assert {tuple(r) for r in after.collect()} == {(1, None, None), (9, 102, None), (4, 104, None)}
