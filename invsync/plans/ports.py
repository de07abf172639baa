"""Inventory types of landed interfaces, from type codes, or from media names and speed bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import trim_ws
from invsync.sources.collections import RECORD_POS
from invsync.sources.landed import collection_records, vstr

OTHER = "other"

# Interface types by the controllers' codes.
CAMPUS_TYPES = {
    "1000base-t": ["Physical", "Management"],
    "virtual": ["Virtual", "SVI", "Loopback", "Tunnel", "NVE"],
    "lag": ["Port-Channel"],
}
FABRIC_TYPES = {
    "1000base-t": ["INTERFACE_ETHERNET", "INTERFACE_MANAGEMENT", "eth", "mgmt"],
    "virtual": ["INTERFACE_LOOPBACK", "INTERFACE_VLAN", "INTERFACE_NVE", "INTERFACE_ST", "loopback", "vlan", "nve"],
    "lag": ["INTERFACE_PORT_CHANNEL", "port-channel"],
}

# Interface types by the start of a load balancer's media name; the first that fits counts.
MEDIA_TYPES = {
    "100000": "100gbase-x-qsfp28",
    "40000": "40gbase-x-qsfpp",
    "25000": "25gbase-x-sfp28",
    "10000T": "10gbase-t",
    "10000": "10gbase-x-sfpp",
    "1000SX": "1000base-x-sfp",
    "1000LX": "1000base-x-sfp",
    "1000T": "1000base-t",
    "100TX": "100base-tx",
    "100FX": "100base-fx",
}

# Interface types by the least speed in Mbps, for media names with another start.
SPEED_TYPES = {
    100_000: "100gbase-x-qsfp28",
    40_000: "40gbase-x-qsfpp",
    25_000: "25gbase-x-sfp28",
    10_000: "10gbase-x-sfpp",
    1_000: "1000base-t",
    100: "100base-tx",
}


def _first(cases: list[tuple[Column, str]]) -> Column:
    chosen = F.when(F.lit(False), F.lit(None).cast("string"))
    for condition, port_type in cases:
        chosen = chosen.when(condition, port_type)
    return chosen.otherwise(OTHER)


def type_of_code(code: Column, types: dict[str, list[str]]) -> Column:
    return _first([(code.isin(codes), port_type) for port_type, codes in types.items()])


def type_of_media(name: Column, media: Column) -> Column:
    """The type of a load balancer's interface; its management and loopback ports are known by name."""
    text = F.upper(trim_ws(media))
    speed = F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("decimal(38,0)")
    return _first(
        [(name == "mgmt", "1000base-t"), (name.startswith("lo"), "virtual")]
        + [(text.startswith(start), port_type) for start, port_type in MEDIA_TYPES.items()]
        + [(speed >= least, port_type) for least, port_type in SPEED_TYPES.items()]
    )


def classify_landed_ports(spark: SparkSession, base: str) -> DataFrame:
    """The inventory type of each landed campus, fabric and load-balancer interface."""
    place = ["collection", *RECORD_POS]
    pages = collection_records(spark, base, "campus_interfaces", "switch_interfaces")
    is_campus = F.col("collection") == "campus_interfaces"
    code = F.when(is_campus, type_of_code(vstr("interfaceType"), CAMPUS_TYPES)).otherwise(type_of_code(vstr("ifType"), FABRIC_TYPES))
    by_code = pages.select(*place, F.when(is_campus, vstr("portName")).otherwise(vstr("ifName")).alias("name"), code.alias("type"))
    balancers = collection_records(spark, base, "lb_interfaces")
    return by_code.unionByName(balancers.select(*place, vstr("name").alias("name"), type_of_media(vstr("name"), vstr("mediaActive")).alias("type")))
