"""Business rule configuration for a set of books."""

from dataclasses import asdict, dataclass
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Rules:
    """Catalogue naming conventions and the opening date of the books.

    Attributes:
        opening_date: Stock is zero at the end of this day; only later activity is posted.
        resale_subcategory: Sales of this subcategory consume purchase lots, not manufactured units.
        resale_category: Items of this category are tracked by purchase lot.
        card_prefix: Case-insensitive subcategory prefix of products that use card stock.
        card_stock_suffix: Appended to a style to form its card stock item name.
        print_suffix: Appended to a style to form its print item name.
        bom_slots: Bill of materials columns, each naming one supply item.
    """

    opening_date: date = date(2024, 12, 31)
    resale_subcategory: str = "Sticker"
    resale_category: str = "Sticker"
    card_prefix: str = "card"
    card_stock_suffix: str = "-CSto"
    print_suffix: str = "-Prin"
    bom_slots: tuple[str, ...] = (
        "backboard_size",
        "plastic_sleeve_size",
        "matting_size",
        "frame_size",
    )

    def as_notes(self) -> dict[str, Any]:
        """Serialize the rules to a JSON-compatible dict to store with the books."""
        encoded = {
            "opening_date": self.opening_date.isoformat(),
            "bom_slots": list(self.bom_slots),
        }
        return asdict(self) | encoded

    @classmethod
    def from_notes(cls, data: dict[str, Any]) -> "Rules":
        """Deserialize rules from the output of ``as_notes``."""
        opening_date = date.fromisoformat(data["opening_date"])
        return cls(
            **data
            | {"opening_date": opening_date, "bom_slots": tuple(data["bom_slots"])}
        )


DEFAULT_RULES = Rules()
