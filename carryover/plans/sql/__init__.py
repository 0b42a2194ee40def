"""Reference SQL for the migration's queries, for checking them with another engine.

Each ``.sql`` file states in plain SQL what one query returns, over views named
after the source and target tables.  ``-- include: NAME`` pulls in the shared
view definitions of ``NAME.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Query name -> file (without .sql) holding the SQL that states its result.
QUERY_SQL = {
    "migrate_employees": "migrated_employees",
    "migrate_customers": "migrated_customers",
    "migrate_orders": "migrated_orders",
    "migrate_categories": "migrated_categories",
    "migrate_suppliers": "migrated_suppliers",
    "migrate_products": "migrated_products",
    "migrate_order_details": "migrated_order_details",
    "employee_key_map": "employee_keys",
    "order_key_map": "order_keys",
    "product_key_map": "product_keys",
    "supplier_key_map": "supplier_keys",
    "category_key_map": "category_keys",
    "enrich_invoices": "invoices_with_reps",
    "enrich_tracks": "tracks_with_artists",
    "contact_names": "customer_contact_names",
    "resolve_line_keys": "line_composite_keys",
    "stage_invoice_lines": "staged_lines",
    "read_invoice_lines_parallel": "all_invoice_lines",
    "page_invoice_lines": "first_line_pages",
    "last_invoice_line_pages": "final_line_pages",
    "dropped_rows": "rows_not_loaded",
    "unresolved_references": "references_set_null",
    "order_subtotals": "order_line_subtotals",
    "category_revenue": "revenue_per_category",
    "customer_order_history": "history_per_customer",
    "employee_order_credit": "credit_per_employee",
    "new_key_ranges": "generated_key_ranges",
    "orphan_summary": "reference_profile",
    "check_not_null_lines": "lines_with_nulls",
    "line_price_mismatches": "lines_off_list_price",
    "backdated_invoices": "invoices_dated_back",
    "late_invoice_lines": "lines_after_later_invoices",
    "hot_keys": "most_frequent_references",
    "name_collisions": "colliding_names",
    "stream_order_details": "migrated_order_details",
    "incremental_order_migration": "phased_order_loads",
    "stream_daily_sales": "daily_sales_totals",
    "approx_hot_tracks": "frequent_tracks",
    "width_overflow_report": "widened_column_fill",
    "load_report": "table_load_counts",
    "migrate_all": "table_load_counts",
    "restart_migration": "table_load_counts",
    "control_totals": "reconciliation_totals",
    "check_string_widths": "overlong_values",
    "check_duplicate_keys": "repeated_keys",
    "source_key_conflicts": "key_conflicts",
    "exact_repeated_rows": "repeated_source_rows",
    "stream_line_quarantine": "quarantined_lines",
    "check_references": "dangling_target_references",
    "reporting_chain": "manager_chains",
    "reporting_cycles": "manager_cycles",
    "management_span": "manager_spans",
}


def load_sql(name: str) -> str:
    """The SQL of one file with its includes expanded."""
    lines = []
    for line in (HERE / f"{name}.sql").read_text(encoding="utf-8").splitlines():
        if line.strip().startswith("-- include:"):
            included = line.split(":", 1)[1].strip()
            lines.extend(l for l in load_sql(included).splitlines() if not l.startswith("--"))
        else:
            lines.append(line)
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL stating its result."""
    return {query: load_sql(name) for query, name in QUERY_SQL.items()}
