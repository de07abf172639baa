"""Directory exports: one row per attribute value of an entry.

Entries are folded into one row each with ordered multi-valued attributes.
The fold is a keyed aggregate per ``(source_url, dn)``: an entry has a handful
of attributes, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.text import collapse_ws, is_blank, trim_ws
from invsync.operators.identity import with_ids
from invsync.operators.keyed import flag_last
from invsync.operators.merge import LIVE, Compare, merge_outcomes, merged_table
from invsync.sources.tables import read_table

ENTRY = ["source_url", "dn"]

# Attributes folded by scan_directory: output column -> attribute name.
FOLDED = {
    "object_class": "objectClass",
    "sam_account_name": "sAMAccountName",
    "mail": "mail",
    "member_of": "memberOf",
    "user_account_control": "userAccountControl",
    "ip_host_number": "ipHostNumber",
}


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "directory_entries").distinct()


def fold(rows: DataFrame, attrs: dict[str, str], drop_blank: bool = True) -> DataFrame:
    """One row per entry; each output column lists one attribute's values by pos."""
    kept = rows.where(~is_blank("value")) if drop_blank else rows
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col("attr") == name, F.struct("pos", "value")))).alias(col)
        for col, name in attrs.items()
    ]
    folded = kept.groupBy(*ENTRY).agg(*aggs)
    entries = rows.select(*ENTRY).distinct()
    out = entries.join(folded, ENTRY, "left")
    return out.select(
        *ENTRY,
        *[F.coalesce(F.transform(c, lambda x: x["value"]), F.array().cast("array<string>")).alias(c) for c in attrs],
    )


def scan_directory(spark: SparkSession, base: str) -> DataFrame:
    """Directory entries folded into one row each, blank values dropped."""
    return fold(_entries(spark, base), FOLDED)


def first_values(rows: DataFrame, attrs: list[str]) -> DataFrame:
    """Each entry's value at pos 0 for the given attributes (the smallest if
    several differ), plus whether it is a user entry."""
    at0 = rows.where(F.col("pos") == 0)
    aggs = [F.min(F.when(F.col("attr") == a, F.col("value"))).alias(a) for a in attrs]
    per = at0.groupBy(*ENTRY).agg(*aggs)
    classes = rows.where(F.col("attr") == "objectClass").groupBy(*ENTRY).agg(
        F.max(F.col("value") == F.lit("user")).alias("is_user"),
        F.max(F.lower("value") == F.lit("user")).alias("is_user_ci"),
        F.max(F.lower("value") == F.lit("computer")).alias("is_computer"),
    )
    return rows.select(*ENTRY).distinct().join(per, ENTRY, "left").join(classes, ENTRY, "left")


def filter_scope(spark: SparkSession, base: str, as_of: str = "2026-12-01 00:00:00", days: int = 30) -> DataFrame:
    """Enabled user accounts changed within the look-back window."""
    e = first_values(_entries(spark, base), ["userAccountControl", "whenChanged"])
    uac = trim_ws("userAccountControl").try_cast("bigint")
    wc = F.col("whenChanged")
    stamp = F.try_to_timestamp(F.substring(wc, 1, 14), F.lit("yyyyMMddHHmmss"))
    well_formed = wc.rlike(r"^[0-9]{14}\.0Z$")
    since = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    keep = (
        F.coalesce(F.col("is_user_ci"), F.lit(False))
        & uac.isNotNull()
        & (F.col("userAccountControl").rlike(r"^\s*[+-]?[0-9]+\s*$"))
        & ((uac.bitwiseAND(F.lit(2))) == 0)
        & well_formed
        & (stamp >= since)
    )
    return e.where(F.coalesce(keep, F.lit(False))).select(*ENTRY)


def compose_text(spark: SparkSession, base: str) -> DataFrame:
    """Composed user text fields with null-preserving rules."""
    e = first_values(_entries(spark, base), ["givenName", "sn", "sAMAccountName", "title", "mail"])
    e = e.where(F.coalesce("is_user", F.lit(False)))
    parts = F.filter(F.array("givenName", "sn"), lambda p: p.isNotNull() & (p != F.lit("")))
    words = F.filter(F.split(F.coalesce("title", F.lit("")), r"(?U)\s+"), lambda w: w != F.lit(""))
    return e.select(
        *ENTRY,
        F.array_join(parts, " ").alias("full_name"),
        F.upper("sAMAccountName").alias("account"),
        F.when(F.col("title").isNull(), F.array().cast("array<string>")).otherwise(words).alias("title_words"),
        F.substring("title", 1, 64).alias("short_title"),
        F.coalesce(F.col("mail"), F.lit("")).alias("mail_text"),
    )


def address_registrations(rows: DataFrame, stored: DataFrame, prefix: str | None = None, domain: str = "CORP.EXAMPLE.NET") -> DataFrame:
    e = first_values(rows, ["ipHostNumber", "dhcpStatic", "description"]).where(~is_blank("ipHostNumber"))
    addr = trim_ws("ipHostNumber")
    address = F.concat(addr, F.lit(f"/{prefix}")) if prefix else addr
    active = F.lower(trim_ws(F.coalesce("dhcpStatic", F.lit("")))) == F.lit("true")
    desc = F.coalesce(F.col("description"), F.lit(""))
    owner = F.upper(F.regexp_extract("dn", r"CN=([^,]*)", 1))
    text = F.when(active, F.regexp_replace(desc, r"^Connected to ", "")).otherwise(
        F.concat(owner, F.lit("@"), F.lit(domain), F.lit(": "), desc)
    )
    cand = e.select(
        *ENTRY, address.alias("address"),
        F.when(active, F.lit("active")).otherwise(F.lit("dhcp")).alias("status"),
        F.substring(F.regexp_replace(text, r"(?U)\s+", " "), 1, 64).alias("description"),
    )
    cand = flag_last(cand, ["address"], ["dn", "source_url"])
    s = stored.groupBy("address").agg(
        F.min_by("status", "id").alias("s_status"), F.min_by("description", "id").alias("s_desc"), F.count(F.lit(1)).alias("n")
    )
    j = cand.join(s, "address", "left")
    outcome = (
        F.when(~F.col("is_last"), F.lit("skipped"))
        .when(F.col("n").isNull(), F.lit("created"))
        .when(~F.col("status").eqNullSafe(F.col("s_status")) | ~F.col("description").eqNullSafe(F.col("s_desc")), F.lit("updated"))
        .otherwise(F.lit("noop"))
    )
    return j.select(*ENTRY, "address", "status", "description", outcome.alias("outcome"))


def registered_addresses(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """The address table after the registrations are merged."""
    winners = outcomes.where("outcome != 'skipped'").select("address", "status", "description")
    return with_ids(merged_table(stored, winners, ["address"], ["status", "description"]), "addresses", "address").drop("outcome")


def sync_address_registrations(spark: SparkSession, base: str, prefix: str | None = None, domain: str = "CORP.EXAMPLE.NET") -> DataFrame:
    """Directory computers that register an IP become IP records, merged by address."""
    return address_registrations(_entries(spark, base), read_table(spark, base, "inv_addresses"), prefix, domain)


def sync_directory(spark: SparkSession, base: str) -> DataFrame:
    """Users to contacts by (name, email) and computers to devices by name.

    Users are enabled accounts (account-control bit 2 clear); a contact's name
    is the display name, else given name and surname; its comment lists the
    title and account; one without a mail address is keyed by its name alone.  Computers are named by their first DNS label.  One
    outcome row per entry and resource.
    """
    rows = _entries(spark, base)
    e = first_values(rows, ["displayName", "givenName", "sn", "mail", "title", "sAMAccountName", "userAccountControl", "dNSHostName", "cn", "operatingSystem", "operatingSystemVersion", "description"])
    uac = trim_ws("userAccountControl").try_cast("bigint")
    users = e.where(F.coalesce("is_user", F.lit(False)) & (F.coalesce(uac, F.lit(0)).bitwiseAND(F.lit(2)) == 0))
    parts = F.filter(F.array("givenName", "sn"), lambda p: p.isNotNull() & (p != F.lit("")))
    contact_name = F.coalesce(F.when(~is_blank("displayName"), trim_ws("displayName")), F.array_join(parts, " "))
    contacts = users.select(
        *ENTRY, F.lit("contacts").alias("resource"), contact_name.alias("name"),
        F.coalesce(F.lower(trim_ws("mail")), F.lit("")).alias("email"),
        collapse_ws(F.concat_ws(" ", "title", F.concat(F.lit("("), F.col("sAMAccountName"), F.lit(")")))).alias("comments"),
    )
    stored_contacts = read_table(spark, base, "inv_records").where("resource = 'contacts'")
    stored_contacts = stored_contacts.select("id", "name", F.coalesce(F.lower(trim_ws("scope")), F.lit("")).alias("email"))
    c_out = merge_outcomes(contacts, stored_contacts, ["name", "email"], ["source_url", "dn"], [], labels=LIVE, key_ok=~is_blank("name"))
    comps = e.where(F.coalesce("is_computer", F.lit(False)))
    host = F.coalesce(F.when(~is_blank("dNSHostName"), trim_ws("dNSHostName")), trim_ws("cn"))
    os_text = collapse_ws(F.concat_ws(" ", "operatingSystem", "operatingSystemVersion"))
    devices = comps.select(
        *ENTRY, F.lit("devices").alias("resource"), F.substring(F.substring_index(host, ".", 1), 1, 64).alias("name"),
        F.lit("active").alias("status"), os_text.alias("comments"),
    )
    d_out = merge_outcomes(
        devices, read_table(spark, base, "inv_devices").select("id", "name", "status"), ["name"], ["source_url", "dn"],
        [Compare("status")], labels=LIVE,
    )
    cols = [*ENTRY, "resource", "name", "comments", "outcome", "reason"]
    return c_out.select(*cols).unionByName(d_out.select(*cols))
