"""Customers that occur more than once: in the source, in the target, or in both.

Two records are taken for the same customer if at least two of five fields agree: contact
name, company, address with postal code, phone and fax.  Case and extra blanks do not count in
texts, and only digits count in numbers; empty values never agree.

Every pair of filled fields of a record is a key.  Records that share a key match, so joins and
groups on these keys find all matches, and no two records are compared that do not match.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import contact_name
from carryover.operators.checks import CheckFailedError, distinct_rows, union_all
from carryover.operators.digest import row_digest
from carryover.operators.graph import connected_components
from carryover.operators.reshape import conform
from carryover.plans.migration import Migration, target_schema
from carryover.session import join_path, list_dirs, materialize, path_exists

FIELDS = ("contact", "company", "address", "phone", "fax")
STORE, TARGET, BRANCH = "store", "customers", "branch"
MOST_EDITS = 2


def _text(c: Column | str) -> Column:
    squeezed = F.lower(F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " ")))
    return F.when(squeezed != "", squeezed)


def _number(c: str) -> Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(digits != "", digits)


def _records(rows: DataFrame, table: str) -> DataFrame:
    """Distinct customers in target columns, with a name for each record and its fields to compare."""
    rows = distinct_rows(rows)
    fields = {"contact": _text("ContactName"), "company": _text("CompanyName"),
              "address": F.concat(_text("Address"), F.lit("\n"), _text("PostalCode")), "phone": _number("Phone"), "fax": _number("Fax")}
    record = F.concat_ws(":", F.lit(table), "CustomerID", F.hex(row_digest(rows.columns)))
    return rows.select(record.alias("record"), F.lit(table).alias("table"), F.col("CustomerID").alias("id"),
                       F.struct(*rows.columns).alias("row"), *[c.alias(name) for name, c in fields.items()])


def customer_records(m: Migration, branch: DataFrame) -> DataFrame:
    """All customer records of the source, the target and the ``branch`` table of the target, written once."""
    return materialize(union_all([
        _records(m.new_customers(), STORE), _records(m.existing("Customers"), TARGET),
        _records(conform(branch, target_schema("Customers")), BRANCH)]), "customer-records")


def _agreements(records: DataFrame) -> DataFrame:
    """Each record with one ``key`` per pair of filled fields; ``fields`` names the pair."""
    keys = [F.struct(F.array(F.lit(a), F.lit(b)).alias("fields"),
                     F.concat(F.lit(f"{a}\t{b}\t"), a, F.lit("\t"), b).alias("key")) for a, b in combinations(FIELDS, 2)]
    return records.select("record", "table", "id", F.inline(F.array(*keys))).where(F.col("key").isNotNull())


def customer_match_candidates(m: Migration, branch: DataFrame) -> DataFrame:
    """Source customers and the target customers they agree with: both ids, the table, the fields and their number."""
    keyed = _agreements(customer_records(m, branch))
    store = keyed.where(F.col("table") == STORE).select("key", "fields", F.col("id").cast("bigint").alias("source_customer_id"))
    target = keyed.where(F.col("table") != STORE).select("key", F.col("id").alias("target_customer_id"),
                                                         F.col("table").alias("target_table"))
    rules = F.sort_array(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("rules")
    return (store.join(target, "key").groupBy("source_customer_id", "target_customer_id", "target_table").agg(rules)
            .withColumn("score", F.size("rules").cast("int")))


def real_customers(records: DataFrame) -> DataFrame:
    """``records`` with the ``customer`` each belongs to: those that match directly or through others share one."""
    same_id = records.where(F.col("table") != STORE).select("record", F.concat(F.lit("id\t"), "id").alias("key"))
    keyed = materialize(_agreements(records).select("record", "key").union(same_id), "customer-keys")
    # All records with a key match each other, so links to one of them say the same as links between all.
    hubs = materialize(keyed.groupBy("key").agg(F.min("record").alias("hub"), F.count("*").alias("n"))
                       .where(F.col("n") > 1).select("key", "hub"), "customer-hubs")
    links = keyed.join(hubs, "key").select(F.col("record").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links, "customers").withColumnRenamed("node", "record")
    return records.join(groups, "record", "left").withColumn("customer", F.coalesce("component", "record")).drop("component")


def customer_ids(members: DataFrame) -> DataFrame:
    """(customer, customer_id, in_target, row): the id and the record by which each real customer goes on.

    That is the smallest target id, or the lowest source id of a customer without a target record.
    """
    in_target = F.col("table") != STORE
    order = F.struct(~in_target, F.when(in_target, F.col("id")), F.when(~in_target, F.col("id").cast("bigint")),
                     F.col("table") == BRANCH, "record")
    return members.groupBy("customer").agg(F.min_by("id", order).alias("customer_id"), F.max(in_target).alias("in_target"),
                                           F.min_by("row", order).alias("row"))


def customer_master(m: Migration, branch: DataFrame) -> DataFrame:
    """One row per real customer of both databases, with the orders of all its records on either side."""
    members = materialize(real_customers(customer_records(m, branch)), "customer-members")
    is_store = F.col("table") == STORE
    counts = members.groupBy("customer").agg(F.count_if(is_store).alias("store_records"),
                                             F.count_if(~is_store).alias("target_records"))

    def orders(rows: DataFrame, customer: str, date: str, owners: Column, name: str) -> DataFrame:
        per_id = rows.where(F.col(customer).isNotNull()).groupBy(F.col(customer).cast("string").alias("id")).agg(
            F.count("*").alias("n"), F.min(date).alias("first"), F.max(date).alias("last"))
        owned = members.where(owners).select("customer", "id").distinct().join(per_id, "id")
        return owned.select("customer", F.lit(name).alias("side"), "n", "first", "last")

    both = orders(m.distinct("music_invoice"), "CustomerId", "InvoiceDate", is_store, "new").union(
        orders(m.existing("Orders"), "CustomerID", "OrderDate", ~is_store, "existing"))
    dated = both.groupBy("customer").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("n"))).alias(f"{side}_orders") for side in ("new", "existing")],
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    return customer_ids(members).join(counts, "customer").join(dated, "customer", "left").select(
        "customer_id", "in_target", "store_records", "target_records",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_orders", "existing_orders")],
        "first_order", "last_order")


MERGED_ORDERS = ["OrderID", "source_invoice_id", "CustomerID", "EmployeeID", "OrderDate"]


def merge_customers(m: Migration, branch: DataFrame, root: str) -> DataFrame:
    """Write one customer table, one order table and the map of old customer ids under ``root``; return the orders.

    ``Customers`` has one row per real customer, ``customer_map`` leads from every old id to the one that stays,
    and ``Orders`` holds the orders of both databases under these ids.  Each attempt has its own folder, and
    ``Orders`` is written last: without its success marker nothing counts as published, and with it the merge is
    not repeated.  Fails before writing if the source id that a customer would keep is a target id of another.
    """
    done = [run for run in list_dirs(m.spark, root) if path_exists(m.spark, join_path(root, run, "Orders", "_SUCCESS"))]
    run = join_path(root, done[0] if done else uuid.uuid4().hex)
    if not done:
        members = materialize(real_customers(customer_records(m, branch)), "customer-members")
        kept = materialize(customer_ids(members), "customer-ids")
        taken = members.where(F.col("table") != STORE).select(F.col("id").alias("customer_id")).distinct()
        clash = kept.where(~F.col("in_target")).join(taken, "customer_id", "left_semi").select("customer_id").first()
        if clash:
            raise CheckFailedError("Customers", "merged_ids", f"{clash[0]} names customers of both databases")
        ids = materialize(members.join(kept.select("customer", "customer_id"), "customer").select(
            (F.col("table") == STORE).alias("in_store"), F.col("id").alias("old_id"), "customer_id").distinct(), "customer-map")

        def filed(orders: DataFrame, in_store: bool) -> DataFrame:
            owners = ids.where(F.col("in_store") == in_store).select("old_id", "customer_id")
            return orders.join(owners, F.col("CustomerID") == F.col("old_id"), "left").withColumn(
                "CustomerID", F.coalesce("customer_id", "CustomerID")).select(*MERGED_ORDERS)

        orders = filed(m.orders_with_lineage().withColumnRenamed("_src_id", "source_invoice_id"), True).union(
            filed(m.existing("Orders").withColumn("source_invoice_id", F.lit(None).cast("bigint")), False))
        conform(kept.select(F.col("row").withField("CustomerID", F.col("customer_id")).alias("row")).select("row.*"),
                target_schema("Customers")).write.parquet(join_path(run, "Customers"))
        ids.write.parquet(join_path(run, "customer_map"))
        orders.write.parquet(join_path(run, "Orders"))
    return m.spark.read.parquet(join_path(run, "Orders"))


# ---------------------------------------------------------------- misspelled names
def store_names(m: Migration) -> DataFrame:
    """(customer_id, name, country) of the distinct source customers that have a contact name."""
    return m.distinct("music_customer").select(F.col("CustomerId").alias("customer_id"), contact_name("FirstName", "LastName")
                                               .alias("name"), F.col("Country").alias("country")).where("name is not null")


def _part_start(length: Column, part: Column, parts: int) -> Column:
    """Where a part of a text starts if it is cut into ``parts`` of nearly equal length, the longer ones last."""
    return part * F.floor(length / parts) + F.greatest(part - (parts - length % parts), F.lit(0))


def fitting_customers(typed: DataFrame, customers: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """(typed_id, customer_id, edits): customers whose country is that of a typed name and whose name is few edits away.

    ``typed`` has typed_id, name and country; ``customers`` has customer_id, name and country.  An edit inserts,
    deletes or replaces a character; case does not count.  A name is cut into one part more than there are edits,
    so one part stays whole and lies at most a few places off in the other name.  Only names that share such a
    part are compared.
    """
    parts = most_edits + 1

    def names(rows: DataFrame) -> DataFrame:
        return rows.select(F.lower("name").alias("name"), F.lower("country").alias("country")).dropna().distinct()

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    size = F.length("name")
    known = names(customers).select("name", "country", size.alias("size"), part)
    start = _part_start(F.col("size"), F.col("part"), parts)
    end = _part_start(F.col("size"), F.col("part") + 1, parts)
    known = known.select(F.col("name").alias("known"), "country", "size", "part",
                         F.col("name").substr((start + 1).cast("int"), (end - start).cast("int")).alias("piece"))

    # With a part shifted by some places, the edits before it and after it must make up for the shift.
    shifts = [(longer, shift) for longer in range(-most_edits, most_edits + 1) for shift in range(-most_edits, most_edits + 1)
              if abs(shift) + abs(longer - shift) <= most_edits]
    places = F.inline(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("shift")) for a, b in shifts]))
    asked = names(typed).select("name", "country", places).withColumn("size", F.length("name") - F.col("longer")).where("size >= 0")
    asked = asked.select("*", part).withColumns({"from": start + F.col("shift"), "to": end + F.col("shift")})
    asked = asked.where((F.col("from") >= 0) & (F.col("to") <= F.length("name"))).select(
        "name", "country", "size", "part",
        F.col("name").substr((F.col("from") + 1).cast("int"), (F.col("to") - F.col("from")).cast("int")).alias("piece")).distinct()

    edits = F.levenshtein("name", "known", most_edits)
    pairs = materialize(asked.join(known, ["country", "size", "part", "piece"]).select("name", "known", "country", edits.alias("edits"))
                        .where(F.col("edits") >= 0).distinct(), "fitting-names")
    by_typed = typed.select("typed_id", F.lower("name").alias("name"), F.lower("country").alias("country"))
    by_customer = customers.select("customer_id", F.lower("name").alias("known"), F.lower("country").alias("country"))
    return pairs.join(by_typed, ["name", "country"]).join(by_customer, ["known", "country"]).select(
        "typed_id", "customer_id", "edits").distinct()


__all__ = ["customer_match_candidates", "customer_master", "merge_customers", "fitting_customers", "store_names"]
