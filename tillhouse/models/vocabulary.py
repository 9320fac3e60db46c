"""Reference data for the store's order statuses and sales channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

# Order statuses as they appear in the source system, in fulfilment order.
PAYMENT_APPROVED = "Pagamento Aprovado"
PREPARING_DELIVERY = "Preparando Entrega"
INVOICING = "Faturando"
INVOICED = "Faturado"
CANCELLED = "Cancelado"
STATUSES = (PAYMENT_APPROVED, PREPARING_DELIVERY, INVOICING, INVOICED, CANCELLED)

# Predicate for orders that count as sales. It also excludes orders with a null status.
NOT_CANCELLED = f"order_status_id != '{CANCELLED}'"

# Sales channel names by ID, and channel IDs by tracked platform. The marketplace is not tracked.
CHANNEL_NAMES = {1: "Site", 2: "App", 4: "Marketplace"}
PLATFORM_CHANNELS = {"WEB": 1, "ANDROID": 2, "IOS": 2}


def channel_name(channel_id_column: str = "channel_id") -> Column:
    """Map a channel ID to its name, or null if the ID is unknown."""
    return _map_values(channel_id_column, CHANNEL_NAMES)


def platform_channel(platform_column: str = "platform") -> Column:
    """Map a platform to its sales channel ID, or null if the platform is unknown."""
    return _map_values(platform_column, PLATFORM_CHANNELS)


def _map_values(column: str, mapping: dict) -> Column:
    return try_element_at(
        create_map(*[lit(element) for pair in mapping.items() for element in pair]),
        column,
    )
