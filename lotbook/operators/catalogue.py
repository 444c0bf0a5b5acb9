"""Item master and bill of materials (BOM) dimensions, and BOM explosion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.sql import identifier, literal
from lotbook.functions.text import trim_to_null, normalize_text
from lotbook.operators.ordering import top_row_per_key
from lotbook.operators.skew import Dimension
from lotbook.rules import DEFAULT_RULES, Rules

ITEM_ATTRIBUTES = ("style", "subcategory", "category", "final_product", "input_product")


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record per non-null key, for tables where corrections are appended."""
    return top_row_per_key(df.dropna(subset=keys), keys, "row_no").drop("row_no")


def item_dimension(item_master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per item, with ``stock_kind``: 'purchased', 'made', or null if neither."""
    stock_kind = f"""CASE
        WHEN category = {literal(rules.resale_category)} OR input_product THEN 'purchased'
        WHEN final_product AND category IS NOT NULL THEN 'made'
    END AS stock_kind"""
    items = get_latest_records(
        item_master.selectExpr("row_no", "item", *ITEM_ATTRIBUTES), "item"
    )
    return items.selectExpr("*", stock_kind)


def unpivot_bom(
    bill_of_materials: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot the BOM to one row per populated slot. Missing slot columns are treated as null."""
    columns = bill_of_materials.columns
    stack_args = ", ".join(
        f"{literal(slot)}, string({identifier(slot) if slot in columns else 'NULL'})"
        for slot in rules.bom_slots
    )
    return (
        bill_of_materials.selectExpr(
            "row_no",
            "subcategory",
            f"stack({len(rules.bom_slots)}, {stack_args}) AS (slot, entry)",
        )
        .selectExpr(
            "row_no", "slot", "subcategory", f"{trim_to_null('entry')} AS component"
        )
        .where("subcategory IS NOT NULL AND component IS NOT NULL")
    )


def build_bom_dimension(bom_lines: DataFrame) -> Dimension:
    """Build a dimension holding each subcategory's map of component to quantity per unit."""
    quantities = bom_lines.groupBy("subcategory", "component").count()
    bom_expr = (
        "map_from_entries(sort_array(collect_list(struct(component, count)))) AS recipe"
    )
    return Dimension(
        quantities.groupBy("subcategory").agg(expr(bom_expr)), "subcategory"
    )


def explode_components(
    products: DataFrame, bom_dim: Dimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each product into one row per ``component``, with its per-unit quantity as ``need``.

    A product requires the supplies listed for its ``subcategory``, and the artwork of its
    ``style``: card stock if it is a card and otherwise a print.
    """
    is_card = f"startswith({normalize_text('subcategory')}, {literal(rules.card_prefix.lower())})"
    suffix = f"IF({is_card}, {literal(rules.card_stock_suffix)}, {literal(rules.print_suffix)})"
    components = "array_union(coalesce(map_keys(_recipe), array()), array(_artwork))"
    qty_per_unit = (
        "coalesce(try_element_at(_recipe, component), 0) + int(component <=> _artwork)"
    )
    return (
        bom_dim.attach(products, "recipe AS _recipe")
        .selectExpr("*", f"concat({trim_to_null('style')}, {suffix}) AS _artwork")
        .selectExpr("*", f"explode({components}) AS component")
        .where("component IS NOT NULL")
        .selectExpr("* EXCEPT (_recipe, _artwork)", f"{qty_per_unit} AS need")
    )
