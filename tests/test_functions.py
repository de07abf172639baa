"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import ipaddress

import pytest
from pyspark.sql import functions as F
from invsync.functions.rules import CAMPUS_MODEL_RULES, FABRIC_MODEL_RULES, LINUX_INTERFACE_TYPE_RULES, first_changing_rule
from invsync.functions.text import canonical_vendor, short_hostname, slugify, strip_instance_port, title_case
from invsync.functions.units import to_gb, to_int, to_mb
from invsync.plans.fabric import standard_model


def one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_vendor_names_and_slugs(spark):
    raw = ["NVIDIA", "hpe", "cIsCo", "  hewlett   packard enterprise ", "VMWARE", "Juniper Networks", "", "dell emc", "3com"]
    assert one(spark, raw, canonical_vendor) == [
        "Nvidia", "HPE", "cIsCo", "Hewlett Packard Enterprise", "VMware", "Juniper Networks", "", "Dell EMC", "3Com",
    ]
    assert one(spark, ["cIsCo", "Hewlett-Packard Co.", "  a__b  c--d ", "Café Über", None], slugify) == [
        "cisco", "hewlett-packard-co", "a-b-c-d", "café-über", None,
    ]


def test_title_case_follows_letters(spark):
    assert one(spark, ["hewlett-packard", "BORDER GATEWAY", "o'neil 2nd"], title_case) == ["Hewlett-Packard", "Border Gateway", "O'Neil 2Nd"]


def test_models(spark):
    assert one(spark, ["C9300-48P-K9", "WS-C3560-48PS-S", "AIR-AP2802I-E-K9", "C9800-40-K9,C9800-L", "", None], lambda c: standard_model(c, CAMPUS_MODEL_RULES)) == [
        "Catalyst 9300-48P", "Catalyst 3560-48PS-S", "Catalyst 2802I-E", "Catalyst 9800-40-K9", "Unknown", "Unknown",
    ]
    assert one(spark, ["N9K-SUP-A", "N9K-C93180YC-FX", " N3K-C3172PQ "], lambda c: standard_model(c, FABRIC_MODEL_RULES)) == [
        "Nexus 9000 SUP-A", "Nexus 93180YC-FX", "Nexus 3172PQ",
    ]


def test_first_changing_rule(spark):
    assert one(spark, ["lo", "docker0", "bond1", "eth0", "enp3s0", "wlan0", None], lambda c: first_changing_rule(c, LINUX_INTERFACE_TYPE_RULES)) == [
        "virtual", "bridge", "lag", "1000base-t", "1000base-t", "wlan0", "",
    ]


def test_units(spark):
    assert one(spark, ["1073741824", "2.5e9", "NaN", "", "abc", "-1"], to_gb) == [1, 2, None, None, None, 0]
    assert one(spark, ["123", "12a", "", "-1", None], to_int) == [123, 0, 0, 0, 0]
    assert one(spark, ["2048", "abc", None, "1023"], to_mb) == [2, None, None, 0]


def test_hostnames(spark):
    assert one(spark, ["web-01.example.com:9100", "10.0.0.1:9100", "[fd00::1]:9100", " host.x ", ""], lambda c: short_hostname(strip_instance_port(c))) == [
        "web-01", "10.0.0.1", "fd00::1", "host", "Unknown",
    ]


ADDRESSES = ["::", "::1", "fe80::1", "2001:db8::8a2e:370:7334", "1:2:3:4:5:6:7:8", "::ffff:10.0.0.1", "1::", "febf::", "fec0::"]
