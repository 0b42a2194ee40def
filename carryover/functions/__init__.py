"""Column functions used by the migration jobs."""

from carryover.functions.text import contact_name, digits_text, name_key, utf16_units

__all__ = ["contact_name", "digits_text", "name_key", "utf16_units"]
