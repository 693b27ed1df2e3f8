"""Standardisation of categorical codes."""

from collections.abc import Mapping

from tillhouse.functions.text import ascii_upper

# Mappings from upper-cased source system codes to canonical values.
GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
LOYALTY_LEVELS = {
    "BRONZE": "Bronze",
    "SILVER": "Silver",
    "GOLD": "Gold",
    "PLATINUM": "Platinum",
}
ORDER_STATUSES = {
    "DELIVERED": "Delivered",
    "PENDING": "Pending",
    "SHIPPED": "Shipped",
    "CANCELLED": "Cancelled",
    "CANCELED": "Cancelled",
}
DELIVERY_STATUSES = {"DELIVERED": "Delivered", "PENDING": "Pending", "FAILED": "Failed"}


def standardise_code(
    expr: str, mapping: Mapping[str, str], default: str | None = None
) -> str:
    """Map a code to its canonical value, ignoring case and surrounding spaces.

    Unmapped codes and nulls become ``default``; without a default they pass through, trimmed.
    """
    trimmed = f"trim({expr})"
    map_entries = ", ".join(
        f"'{code}', '{canonical}'" for code, canonical in mapping.items()
    )
    fallback = trimmed if default is None else f"'{default}'"
    return f"coalesce(try_element_at(map({map_entries}), {ascii_upper(trimmed)}), {fallback})"


def gender(expr: str) -> str:
    """Standardise a gender code to 'Male', 'Female' or 'Unknown'."""
    return standardise_code(expr, GENDERS, default="Unknown")


def loyalty_level(expr: str) -> str:
    """Standardise a loyalty level to one of the four tiers, defaulting to the lowest, 'Bronze'."""
    return standardise_code(expr, LOYALTY_LEVELS, default="Bronze")
