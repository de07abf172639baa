"""Ordered regular-expression rule tables applied as column expressions.

Two evaluation modes exist: *apply all* runs every rule in order on the
running value; *first change wins* keeps the result of the first rule whose
substitution changes the value.  Both compile to a fixed chain of
``regexp_replace`` calls, so a rule table costs no join and no UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from invsync.functions.columns import as_col

Rule = tuple[str, str]

# Fabric switch part codes to model names: (pattern, replacement), applied in order.
FABRIC_MODEL_RULES: list[Rule] = [
    (r"^N9K-C", "Nexus "),
    (r"^N9K-", "Nexus 9000 "),
    (r"^N77-", "Nexus 7700 "),
    (r"^N7K-", "Nexus 7000 "),
    (r"^N56-", "Nexus 5600 "),
    (r"^N5K-", "Nexus 5000 "),
    (r"^N3K-C", "Nexus "),
    (r"^N3K-", "Nexus 3000 "),
    (r"^N2K-", "Nexus 2000 "),
]

# Campus platform ids to model names: (pattern, replacement), applied in order.
CAMPUS_MODEL_RULES: list[Rule] = [
    (r"^WS-C", "Catalyst "),
    (r"^IE-", "Catalyst IE "),
    (r"^AIR-AP", "Catalyst "),
    (r"^AIR-CAP", "Catalyst "),
    (r"^C(?=[0-9])", "Catalyst "),
    (r"-K9$", ""),
    (r",.*$", ""),
]

# Linux interface names to interface types: (pattern, replacement); the first
# rule that changes the name wins.
LINUX_INTERFACE_TYPE_RULES: list[Rule] = [
    (r"^lo.*$", "virtual"),
    (r"^docker.*$", "bridge"),
    (r"^bond.*$", "lag"),
    (r"^(eth|ens|enp).*$", "1000base-t"),
]


def _java_replacement(replacement: str) -> str:
    """Backslashes and '$' are special in Java replacements; these are literal."""
    return replacement.replace("\\", "\\\\").replace("$", "\\$")


def apply_all_rules(c, rules: Sequence[Rule]) -> Column:
    """Apply every rule in order to the running value."""
    value = as_col(c)
    for pattern, replacement in rules:
        value = F.regexp_replace(value, pattern, _java_replacement(replacement))
    return value


def first_changing_rule(c, rules: Sequence[Rule]) -> Column:
    """The result of the first rule whose substitution changes the value;
    the value itself when none does; '' for null."""
    value = F.coalesce(as_col(c), F.lit(""))
    results = []
    for pattern, replacement in rules:
        new = F.regexp_replace(value, pattern, _java_replacement(replacement))
        results.append(F.when(new != value, new))
    return F.coalesce(*results, value)


def parse_rule_lines(lines: Sequence[str]) -> list[Rule]:
    """Rules from text lines: split at the first comma; '#' starts a comment."""
    rules: list[Rule] = []
    for line in lines:
        text = line.split("#", 1)[0].strip() if not line.lstrip().startswith("#") else ""
        if not text or "," not in text:
            continue
        pattern, replacement = text.split(",", 1)
        rules.append((pattern.strip(), replacement.strip()))
    return rules
