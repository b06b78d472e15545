"""Entity resolution for company names, ids and ownership hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from siltless.functions.text import WHITESPACE, strip
from siltless.operators import graphs, repair
from siltless.operators.fuzzy import fuzzy_join
from siltless.operators.joins import Lookup, lookup_join
from siltless.plans.transactions import rules
from siltless.runtime.scratch import checkpoint

# Placeholder names shared by many unrelated merchants.
PLACEHOLDER_NAMES = ("", "NULL", "N/A")


def name_lookups(export: DataFrame) -> DataFrame:
    """Return the name-to-id and id-to-name repair mappings from the export, with frequencies."""
    mapping = repair.most_frequent_mapping(
        rules.count_merchant_pairs(export), *rules.MERCHANT_COLUMNS
    )
    direction = when(col("fills") == "name", "company_to_name").otherwise(
        "name_to_company"
    )
    return mapping.withColumn("fills", direction).withColumnRenamed(
        "fills", "direction"
    )


def master_mismatches(export: DataFrame, companies: DataFrame) -> DataFrame:
    """Reconcile the export against the company master and classify each mismatch."""
    observed_df = (
        name_lookups(export)
        .where(col("direction") == "company_to_name")
        .select(
            col("lookup_key").alias("company_id"),
            col("partner").alias("observed_name"),
            "total_votes",
        )
    )
    master_df = companies.select(
        "company_id", col("name").alias("master_name"), lit(True).alias("is_listed")
    )
    mismatch_type = (
        when(isnull("is_listed"), "not_in_master")
        .when(isnull("observed_name"), "not_observed")
        .when(~equal_null("observed_name", "master_name"), "name_differs")
    )
    return (
        observed_df.join(master_df, "company_id", "full")
        .select(
            "company_id",
            mismatch_type.alias("finding"),
            "observed_name",
            "master_name",
            zeroifnull("total_votes").alias("votes"),
        )
        .where(isnotnull("finding"))
    )


def repair_from_master(export: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean the export, imputing missing merchant fields from the company master.

    ``repaired`` names the imputed field. Names shared by several companies are not mapped to an id.
    """
    named_companies = companies.where(isnotnull("name"))
    id_to_name = named_companies.select(lit("name"), "company_id", "name")
    name_to_id = (
        named_companies.groupBy("name")
        .agg(F.min("company_id").alias("company_id"), count("*").alias("bearers"))
        .where(col("bearers") == 1)
        .select(lit("company_id"), "name", "company_id")
    )
    lookup = repair.build_repair_lookup(
        id_to_name.union(name_to_id).toDF(*repair.ENTRY_KEY, "partner")
    )
    validated = rules.validate(rules.cast_columns(export))
    return repair.impute_from_lookup(
        validated, lookup, *rules.MERCHANT_COLUMNS, report="repaired"
    )


def identity_components(export: DataFrame) -> DataFrame:
    """Find the connected components of names and company ids linked by transactions.

    Companies sharing a name are first linked to the smallest of their ids. Only shared names
    connect distinct nodes, so the iterative step runs on a small subgraph.
    """
    pair_counts = rules.count_merchant_pairs(export)
    pairs = checkpoint(pair_counts.select(*rules.MERCHANT_COLUMNS)).where(
        ~col("name").isin(*PLACEHOLDER_NAMES)
    )
    min_id_by_name = Lookup.of(
        pairs.groupBy("name").agg(F.min("company_id").alias("node")), ["name"]
    )
    edges = (
        lookup_join(pairs, min_id_by_name).select("company_id", "node").toDF("a", "b")
    )
    components = Lookup.of(graphs.connected_components(edges), ["node"])

    name_nodes = min_id_by_name.rows.select(lit("name"), "name", "node")
    id_nodes = pairs.select(
        lit("company_id"), "company_id", col("company_id").alias("node")
    )
    nodes = name_nodes.union(id_nodes.distinct()).toDF(
        "node_type", "node_value", "node"
    )
    labeled_nodes = lookup_join(nodes, components).select(
        "node_type", "node_value", coalesce("component", "node").alias("component_id")
    )
    component_sizes = labeled_nodes.groupBy("component_id").agg(
        count_if(col("node_type") == "name").alias("name_count"),
        count_if(col("node_type") == "company_id").alias("company_count"),
    )
    return lookup_join(labeled_nodes, Lookup.of(component_sizes, ["component_id"]))


def group_rollup(companies: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each company's ultimate parent, with company-level and group-level paid amounts.

    Companies whose ownership chain contains a cycle belong to no group.
    """
    ownership = companies.select("company_id", "parent_company_id").toDF(
        "node", "parent"
    )
    roots = graphs.find_roots(ownership).toDF("company_id", "root_company_id", "depth")
    paid_df = transactions.where(rules.is_paid())
    revenue = paid_df.groupBy("company_id").agg(F.sum("amount").alias("paid"))
    members = checkpoint(
        roots.join(revenue, "company_id", "left").select(
            "company_id",
            "root_company_id",
            col("depth").cast("int"),
            zeroifnull("paid").alias("paid_amount"),
        )
    )
    group_totals = members.groupBy("root_company_id").agg(
        count("*").alias("group_size"), F.sum("paid_amount").alias("group_paid_amount")
    )
    return lookup_join(
        members, Lookup.of(group_totals, ["root_company_id"], weight="group_size")
    )


def name_suggestions(export: DataFrame, companies: DataFrame) -> DataFrame:
    """Suggest the closest master name within edit distance 2 for each valid but unmatched name.

    Case and whitespace are normalized before matching. Ties go to the smallest company id, and
    ``tied_companies`` counts all companies at that distance.
    """
    normalized_name = regexp_replace(strip(lower("name")), f"[{WHITESPACE}]+", " ")
    validated = rules.validate_merchant(rules.normalize_text(export))
    name_counts = validated.groupBy("name").agg(count("*").alias("row_count"))
    unmatched_df = (
        checkpoint(name_counts)
        .where(col("name") != "")
        .join(companies, "name", "left_anti")
    )
    unmatched_df = checkpoint(unmatched_df.withColumn("sought", normalized_name))
    master_names = checkpoint(
        companies.groupBy(normalized_name.alias("listed")).agg(
            F.min(struct("company_id", "name")).alias("first"),
            count("*").alias("companies"),
        )
    )
    best_matches = (
        fuzzy_join(unmatched_df.select("sought"), master_names.select("listed"))
        .join(master_names, "listed")
        .groupBy("sought", "distance")
        .agg(F.min("first").alias("first"), F.sum("companies").alias("companies"))
        .groupBy("sought")
        .agg(F.min(struct("distance", "first", "companies")).alias("best"))
    )
    return unmatched_df.join(best_matches, "sought", "left").select(
        "name",
        "row_count",
        col("best.first.company_id").alias("suggested_company_id"),
        col("best.first.name").alias("suggested_name"),
        "best.distance",
        zeroifnull("best.companies").alias("tied_companies"),
    )
