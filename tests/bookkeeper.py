"""A brute-force reference implementation that posts one step at a time to verify the Spark jobs.

It shares no code with the library and keeps all state in lists and dicts.
"""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

from tests.plain_text import to_date, to_money, to_number, to_time, trim

OPENING_DATE = date(2024, 12, 31)
SHEETS = (
    ("count_sheet", "count_date", "Inventory"),
    ("purchase_log", "purchase_date", "Purchase"),
    ("production_log", "production_date", "Production"),
    ("rework_log", "rework_date", "Cannibalization"),
    ("sales_sheet", "sales_date", "Sales"),
)
NON_ITEM_COLUMNS = set(
    "row_no entry_time entered_at other_cells email_address sales_date event_id event_name city "
    "total_sales tabling_costs event_notes count_date inventory_activity notes".split()
)


def item_quantities(row):
    """Return the quantity per item for one row of a wide-format sheet."""
    cells = [
        (name, value) for name, value in row.items() if name not in NON_ITEM_COLUMNS
    ]
    cells += [
        (cell["item"], cell["qty"]) for cell in row.get("other_cells") or [] if cell
    ]
    quantities = defaultdict(Decimal)
    for item, raw_qty in cells:
        if item is not None:
            quantities[item] += to_number(raw_qty) or 0
    return quantities


class Record(dict):
    """A row that returns None for missing columns."""

    def __missing__(self, key):
        return None


class ReferenceBookkeeper:
    """Posts the source tables and stores the expected rows in ``books``, keyed by result name."""

    def __init__(self, tables):
        self.books = defaultdict(list)
        self.bom = [Record(row) for row in tables.get("bill_of_materials", [])]
        self.master = defaultdict(Record)
        self.lots = defaultdict(list)
        self.shelf = defaultdict(list)
        self.parts = {}
        self.stock = {}
        self.book = Counter()
        self.adjustment = Counter()
        self._open(tables.get("item_master", []))
        steps = defaultdict(list)
        for priority, (table, date_column, _) in enumerate(SHEETS):
            for row in tables.get(table, []):
                day = to_date(row.get(date_column))
                if day and day > OPENING_DATE:
                    parsed_fields = {
                        date_column: day,
                        "entered_at": to_time(row.get("entry_time")),
                    }
                    steps[day, priority].append(Record(row, **parsed_fields))
        handlers = (self._count, self._buy, self._produce, self._rework, self._sell)
        for self.run_id, (self.day, priority) in enumerate(sorted(steps), start=1):
            rows = steps[self.day, priority]
            self.activity = SHEETS[priority][2]
            self.moves = defaultdict(list)
            self._add(
                "posting_steps", **self._step(), priority=priority, row_count=len(rows)
            )
            handlers[priority](
                sorted(rows, key=lambda row: (row["row_no"], row["purchase_id"]))
            )
            self._move_stock()
        self._close()

    def _add(self, table, *row, **values):
        self.books[table].append(Record(*row, **values))
        return self.books[table][-1]

    def _step(self):
        return {"run_id": self.run_id, "step_date": self.day, "activity": self.activity}

    def _open(self, master_rows):
        for row in sorted(map(Record, master_rows), key=lambda row: row["row_no"]):
            if row["category"] == "Sticker" or row["input_product"]:
                row["stock_kind"] = "purchased"
            elif row["final_product"] and row["category"] is not None:
                row["stock_kind"] = "made"
            if row["item"] is not None:
                self.master[row["item"]] = row
        self.books["item_dimension"] = list(self.master.values())
        self.run_id, self.day = 0, OPENING_DATE
        for item in self.master:
            self._touch(
                (item, None, None),
                0,
                datetime(2024, 12, 31, 23, 59, 59),
                "Initialization",
            )

    def _touch(self, key, delta, entered_at, activity, cost=None):
        if not self.master[key[0]]["stock_kind"]:
            return
        row = self.stock.get(key, Record(qty=0))
        if row["run_id"] != self.run_id:
            row["next_run_id"] = self.run_id
            row = self.stock[key] = self._add(
                "inventory_history",
                zip(("item", "purchase_id", "batch_id"), key),
                run_id=self.run_id,
                stock_date=self.day,
                activity=activity,
                qty=row["qty"],
                cost=cost,
            )
        row["qty"] += delta
        row["entered_at"] = max(
            filter(None, [row["entered_at"], entered_at]), default=None
        )

    def _log(self, row, delta, lot_cost):
        self._add("activity_log", row, **self._step())
        batch_id = row["batch_id"] if row["purchase_id"] is None else None
        key = (row["item"], row["purchase_id"], batch_id, lot_cost)
        self.moves[key].append((delta, row["entered_at"]))

    def _move_stock(self):
        for (item, purchase_id, batch_id, cost), movements in self.moves.items():
            qty = sum(delta for delta, _ in movements)
            entered_at = max(
                (timestamp for _, timestamp in movements if timestamp), default=None
            )
            lot = {
                "item": item,
                "purchase_id": purchase_id,
                "batch_id": batch_id,
                "cost": cost,
            }
            self._add(
                "stock_movements", lot, **self._step(), qty=qty, entered_at=entered_at
            )
            self.book[item] += qty
            if (purchase_id is not None) == (
                self.master[item]["stock_kind"] == "purchased"
            ):
                self._touch(
                    (item, purchase_id, batch_id), qty, entered_at, self.activity, cost
                )
            else:
                self._touch((item, None, None), qty, entered_at, self.activity)

    def _count(self, rows):
        latest_counts = {}
        for row in rows:
            for item, qty in item_quantities(row).items():
                latest_counts[item] = self._add(
                    "unpivot_counts", row, item=item, qty=qty
                )
                self._add("activity_log", latest_counts[item], **self._step())
        for item, line in latest_counts.items():
            adjustment = line["qty"] - self.book[item]
            variance = adjustment - self.adjustment[item]
            self.adjustment[item] = adjustment
            measures = {
                "book": self.book[item],
                "adjustment": adjustment,
                "variance": variance,
            }
            self._add("count_adjustments", line, counted=line["qty"], **measures)
            self._touch((item, None, None), variance, line["entered_at"], "Hand Count")

    def _buy(self, rows):
        for row in rows:
            qty = row["quantity_bought"]
            cost = to_money(row["price_each"])
            lot = self._add(
                "purchase_ledger", row, qty=qty, cost=cost, qty_left=qty or 0
            )
            if row["status"] == "Active":
                self.lots[row["item"]].append(lot)
            if row["item"] is not None:
                self._log(Record(lot, qty=qty or 0), qty or 0, cost)

    def _short(self, kind, ref_id, item, requested_qty, shortage):
        if shortage:
            demand = {
                "kind": kind,
                "ref_id": ref_id,
                "item": item,
                "short_date": self.day,
            }
            self._add(
                "stock_shortages",
                demand,
                **self._step(),
                wanted=requested_qty,
                missing=shortage,
            )

    def _move_lot(self, move_type, ref_id, lot, qty):
        lot["qty_left"] += qty
        movement = {
            "move_type": move_type,
            "ref_id": ref_id,
            "move_date": self.day,
            "qty": qty,
        }
        self._add("purchase_lot_movements", lot, **movement)

    def _draw(self, kind, ref_id, item, requested_qty):
        allocations, remaining_qty = [], requested_qty
        on_hand = [lot for lot in self.lots[item] if lot["qty_left"] > 0]
        for lot in sorted(on_hand, key=lambda lot: lot["purchase_id"]):
            if qty := min(remaining_qty, lot["qty_left"]):
                self._move_lot(
                    "Sale" if kind == "resale" else "Consumption", ref_id, lot, -qty
                )
                allocations.append((lot, qty))
                remaining_qty -= qty
        self._short(kind, ref_id, item, requested_qty, remaining_qty)
        return allocations

    def _post_production(self, move_type, order, batch, lot, qty):
        row = self._add(
            "production_ledger",
            lot,
            batch_id=batch["batch_id"],
            entered_at=order["entered_at"],
            move_date=self.day,
            activity=self.activity,
            move_type=move_type,
            qty=qty,
            cost=lot["cost"] or 0,
        )
        self._log(row, qty, lot["cost"])

    def _components(self, style, subcategory):
        columns = (
            "backboard_size",
            "plastic_sleeve_size",
            "matting_size",
            "frame_size",
        )
        bom_rows = [
            row for row in self.bom if subcategory == row["subcategory"] is not None
        ]
        components = [
            trim(row[column])
            for row in bom_rows
            for column in columns
            if trim(row[column])
        ]
        if trim(style):
            is_card = trim(subcategory).lower().startswith("card")
            components.append(trim(style) + ("-CSto" if is_card else "-Prin"))
        return Counter(components)

    def _make(self, order, unit_no, item, style, subcategory):
        batch_id = len(self.books["production_units"]) + 1
        batch_fields = {
            "batch_id": batch_id,
            "made_date": self.day,
            "activity": self.activity,
        }
        product = {"item": item, "style": style, "subcategory": subcategory}
        unit = self._add(
            "production_units", order, **batch_fields, **product, unit_no=unit_no
        )
        allocations = self.parts[batch_id] = []
        for component, required_qty in self._components(style, subcategory).items():
            self._add(
                "component_demand", batch_fields, component=component, qty=required_qty
            )
            allocations += self._draw("material", batch_id, component, required_qty)
        cost = sum((qty * (lot["cost"] or 0) for lot, qty in allocations), Decimal())
        cost = cost.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        batch = self._add("production_lots", unit, cost=cost, qty=1, status="Active")
        for lot, qty in allocations:
            self._post_production("Consumption", order, batch, lot, -qty)
        self._post_production("Production", order, batch, batch, 1)
        self.shelf[item].append(batch)
        return batch_id

    def _produce(self, rows):
        for row in rows:
            n_units = (
                int(to_number(row["qty_made"]) or 0)
                if row["item_made"] is not None
                else 0
            )
            for unit_no in range(1, n_units + 1):
                self._make(
                    row, unit_no, row["item_made"], row["style"], row["subcategory"]
                )

    def _withdraw(self, kind, row, item, requested_qty):
        withdrawn, self.shelf[item] = (
            self.shelf[item][:requested_qty],
            self.shelf[item][requested_qty:],
        )
        shortage = requested_qty - len(withdrawn)
        for unit_no, batch in enumerate(withdrawn + [Record()] * shortage, start=1):
            batch["status"] = "Exhausted" if kind == "Sale" else "Cannibalized"
            unit = {
                "kind": kind,
                "item": item,
                "unit_no": unit_no,
                "taken_date": self.day,
            }
            ids = {"row_no": row["row_no"], "batch_id": batch["batch_id"]}
            self._add("finished_withdrawals", unit | ids)
        shortage_kind = "produced" if kind == "Sale" else "teardown"
        self._short(shortage_kind, row["row_no"], item, requested_qty, shortage)
        return withdrawn

    def _rework(self, rows):
        requests = {}
        for row in rows:
            fallback_key = row["row_no"] if row["rework_id"] is None else None
            requests.setdefault((row["rework_id"], fallback_key), row)
        orders = []
        for row in requests.values():
            is_valid = (row["qty"] or 0) >= 1 and row["input_item"] is not None
            if is_valid and self.master[row["output_item"]]:
                orders.append(
                    (
                        row,
                        self._withdraw("Teardown", row, row["input_item"], row["qty"]),
                    )
                )
        for order, withdrawn in orders:
            for batch in withdrawn:
                self._post_production("Cannibalized", order, batch, batch, -1)
                for lot, qty in self.parts[batch["batch_id"]]:
                    self._move_lot("Return to Stock", batch["batch_id"], lot, qty)
                    self._post_production("Return to Stock", order, batch, lot, qty)
        for order, withdrawn in orders:
            output = self.master[order["output_item"]]
            product = (output["item"], output["style"], output["subcategory"])
            for unit_no in range(1, order["qty"] + 1):
                row = self._add("rework_ledger", order, unit_no=unit_no, qty=1)
                row["output_batch_id"] = self._make(order, unit_no, *product)
                if unit_no <= len(withdrawn):
                    row["input_batch_id"] = withdrawn[unit_no - 1]["batch_id"]

    def _sell(self, rows):
        for row in rows:
            for item, qty in item_quantities(row).items():
                subcategory = self.master[item]["subcategory"]
                allocations = []
                line = self._add(
                    "unpivot_sales", row, item=item, subcategory=subcategory, qty=qty
                )
                if subcategory == "Sticker" and qty > 0:
                    allocations = self._draw("resale", row["row_no"], item, qty)
                elif qty >= 1:
                    allocations = [
                        (batch, 1)
                        for batch in self._withdraw("Sale", row, item, int(qty))
                    ]
                for lot, allocated_qty in allocations:
                    lot_fields = {
                        name: lot[name] for name in ("purchase_id", "batch_id", "cost")
                    }
                    sale = self._add(
                        "event_sales_ledger", line, **lot_fields, qty=allocated_qty
                    )
                    self._log(sale, -allocated_qty, lot["cost"])
        self.books["event_ledger"] += rows

    def _close(self):
        for lots in self.lots.values():
            for lot in lots:
                lot["status"] = "Active" if lot["qty_left"] > 0 else "Exhausted"

        def sort_key(sale):
            event_key = (
                sale["sales_date"],
                sale["event_name"] is None,
                sale["event_name"],
            )
            return (
                *event_key,
                sale["item"],
                sale["row_no"],
                sale["purchase_id"],
                sale["batch_id"],
            )

        for sales_id, sale in enumerate(
            sorted(self.books["event_sales_ledger"], key=sort_key), 1
        ):
            sale["sales_id"] = sales_id
        for row in self.stock.values():
            self._add("current_inventory", self.master[row["item"]], **row)
