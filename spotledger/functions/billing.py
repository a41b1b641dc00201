"""SQL expressions for billing parties, rates and commissions."""

from __future__ import annotations

from spotledger.functions.text import strip
from spotledger.schemas import RATE_TYPE

# Value of the Priority cell for every spot.
DEFAULT_PRIORITY = 4


def normalize_party_name(field: str) -> str:
    """Trim a name from a header field, replacing null with an empty string."""
    return strip(f"coalesce({field}, '')")


def resolve_client_name(client: str, description: str) -> str:
    """Return the client name, falling back to the order description unless that contains ``Est`` (an estimate)."""
    client = normalize_party_name(client)
    description = normalize_party_name(description)
    return f"CASE WHEN {client} != '' THEN {client} WHEN contains({description}, 'Est') THEN '' ELSE {description} END"


def bill_code(agency: str, client: str, agency_flag: str) -> str:
    """Return ``agency:client`` for agency orders, omitting empty parts, and just the client for other orders."""
    return f"IF({agency_flag} = 'Agency', concat_ws(':', nullif({agency}, ''), nullif({client}, '')), {client})"


def gross_up(net_rate: str, fee: str) -> str:
    """Calculate the gross rate that yields ``net_rate`` after commission.

    The divisor is widened so that the quotient has a scale of 20, enough to round correctly to 10 decimal places.
    """
    return f"try_cast(try_divide({net_rate}, CAST(1 - {fee} AS decimal(13,6))) AS {RATE_TYPE})"


def commission(gross: str, fee: str) -> str:
    """Calculate the agency commission on a gross amount, treating a null fee as 0."""
    return f"({gross} * coalesce({fee}, 0BD))"


def spot_type(rate: str) -> str:
    """Return ``BNS`` for zero-rate bonus spots and ``COM`` for all others, including credits."""
    return f"IF({rate} = 0, 'BNS', 'COM')"
