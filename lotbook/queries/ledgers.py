"""Queries that allocate stock and publish individual ledgers."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import finished_goods, production, purchase_lots
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.posting import require_empty
from lotbook.queries.output import publish_and_read


def production_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all produced and reworked units, with batch IDs from a single gap-free sequence."""
    return production.production_units(Ledgers.from_parquet(spark, data_dir).units)


def component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplies and artwork required for each unit."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return production.component_demand(*ledgers.gather("units", "recipes"))


def resale_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate sales of resale goods to purchase lots in FIFO order, ignoring production demand."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    purchases, sales_lines = ledgers.gather("purchases", "sales_lines")
    lots = purchase_lots.filter_resale_items(
        purchase_lots.to_purchase_ledger(purchases), ledgers.items
    )
    receipts = purchase_lots.lot_receipts(lots)
    return purchase_lots.resale_fifo(receipts, purchase_lots.resale_draws(sales_lines))


def finished_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch allocated from the item's FIFO queue to each unit sold or torn down."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    return finished_goods.finished_withdrawals(ledgers.short_requests, ledgers.fates)


def purchase_lot_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all purchase lot withdrawals for production, rework or resale, and all returns."""
    return purchase_lots.purchase_lot_movements(
        Ledgers.from_parquet(spark, data_dir).lot_movements
    )


def stock_shortages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish all demand that exceeded available stock. With ``strict``, raise if there is any."""
    shortages = publish_and_read(
        out_dir, shortages=Ledgers.from_parquet(spark, data_dir).stock_shortages
    )
    if strict:
        require_empty(shortages=shortages)
    return shortages.drop("activity")


def event_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sales events, excluding item cells and email addresses."""
    return publish_and_read(
        out_dir, event_ledger=Ledgers.from_parquet(spark, data_dir).event_ledger
    )


def purchase_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every purchase lot with its remaining quantity and final status."""
    return publish_and_read(
        out_dir, purchase_ledger=Ledgers.from_parquet(spark, data_dir).purchase_ledger
    )


def production_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the costed production and rework movements, along with component shortages."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    shortages = purchase_lots.lot_shortages(ledgers.lot_draws).where(
        "kind = 'material'"
    )
    return publish_and_read(
        out_dir, production_ledger=ledgers.production_ledger, short_components=shortages
    )


def production_lots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every finished unit with its material cost and final status."""
    return publish_and_read(
        out_dir, production_lots=Ledgers.from_parquet(spark, data_dir).production_lots
    )


def event_sales_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the cost of goods sold per sales line and lot, and the sales that exceeded stock."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    shortages = ledgers.stock_shortages.where("kind IN ('resale', 'produced')")
    return publish_and_read(
        out_dir, event_sales_ledger=ledgers.event_sales_ledger, short_sales=shortages
    )


def rework_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each rework's input and output batch, and requests with no stock to tear down."""
    ledgers = Ledgers.from_parquet(spark, data_dir)
    shortages = finished_goods.unit_shortages(ledgers.short_requests).where(
        "kind = 'teardown'"
    )
    return publish_and_read(
        out_dir, rework_ledger=ledgers.rework_ledger, short_teardowns=shortages
    )
